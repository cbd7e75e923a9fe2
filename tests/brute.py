"""Plain-Python versions of the core rules, used as test references.

These read the Parquet tables with pyarrow and apply the rules row by row
with the standard ``json`` module: slow, obvious and independent of Spark.
"""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq

RIDE_FORMAT = "urn:park:sensors:coaster"
INT_FIELDS = ["passengerCount", "safetyHarness", "chainDog", "brakeEngaged", "moisture"]
DOUBLE_FIELDS = ["totalTrainMass", "ambientTemp", "ambientHumidity", "speed", "acceleration", "vibration1",
                 "vibration2", "temperature", "humidity"]
STRING_FIELDS = ["blockLocation"]
COLUMN = {"passengerCount": "passenger_count", "totalTrainMass": "total_train_mass",
          "safetyHarness": "safety_harness", "ambientTemp": "ambient_temp",
          "ambientHumidity": "ambient_humidity", "speed": "speed", "acceleration": "acceleration",
          "vibration1": "vibration1", "vibration2": "vibration2", "blockLocation": "block_location",
          "chainDog": "chain_dog", "brakeEngaged": "brake_engaged", "moisture": "moisture",
          "temperature": "temperature", "humidity": "humidity"}


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def unique_records(base: str, table: str = "sensor_records") -> list[dict]:
    seen = {}
    for r in rows(base, table):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) and -2**63 <= v < 2**63 else None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    return None


def _str(v):
    return v if isinstance(v, str) else None


def reason(value):
    if value is None:
        return "null", None
    if value.strip() == "":
        return "empty", None
    try:
        doc = json.loads(value)
    except ValueError:
        return "not_json", None
    if isinstance(doc, dict):
        return None, [(0, doc)]
    if isinstance(doc, list) and any(isinstance(x, dict) for x in doc):
        return None, [(i, x) for i, x in enumerate(doc) if isinstance(x, dict)]
    return "not_object", None


def flatten(doc: dict) -> dict:
    payload = doc.get("payload") if isinstance(doc.get("payload"), dict) else {}
    data = payload.get("data") if isinstance(payload.get("data"), dict) else {}
    out = {"guid": _str(doc.get("guid")), "destination": _str(doc.get("destination")),
           "event_time": _str(doc.get("eventTime")), "format": _str(payload.get("format"))}
    for k in INT_FIELDS:
        out[COLUMN[k]] = _num(data.get(k), "int")
    for k in DOUBLE_FIELDS:
        out[COLUMN[k]] = _num(data.get(k), "double")
    for k in STRING_FIELDS:
        out[COLUMN[k]] = _str(data.get(k))
    return out


def messages(base: str) -> list[dict]:
    out = []
    for r in unique_records(base):
        why, docs = reason(r["value"])
        if why is None:
            for i, d in docs:
                m = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "element": i,
                     "arrival_ts": r["arrival_ts"]}
                m.update(flatten(d))
                out.append(m)
    return out


def quarantine(base: str) -> dict:
    out = {}
    for r in unique_records(base):
        why, _ = reason(r["value"])
        if why is not None:
            out[(r["topic"], r["partition"], r["offset"])] = why
    return out


LINE_KEYS = ["ambientTemp", "ambientHumidity", "passengerCount", "totalTrainMass", "speed", "acceleration",
             "vibration1", "vibration2", "chainDog", "brakeEngaged", "moisture"]
_LINE = re.compile(r'"(%s)"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[,\s]|$)' % "|".join(LINE_KEYS),
                   re.ASCII)


def line_values(base: str) -> list[tuple]:
    out = []
    for r in unique_records(base, "ride_fragments"):
        for k, v in _LINE.findall(r["value"] or ""):
            out.append((r["partition"], r["offset"], "vibration" if k.startswith("vibration") else k, float(v), v))
    return out


def reassemble(base: str) -> list[dict]:
    lines = sorted(unique_records(base, "ride_fragments"), key=lambda r: (r["topic"], r["partition"], r["offset"]))
    out, cur = [], None

    def close():
        if cur and cur["lines"]:
            text = "\n".join(cur["lines"])
            text = re.sub(r"\},(\s*)\Z", r"}\1", text)
            try:
                ok = isinstance(json.loads(text), dict)
            except ValueError:
                ok = False
            out.append({"topic": cur["topic"], "partition": cur["partition"], "first_offset": cur["first"],
                        "last_offset": cur["last"], "line_count": len(cur["lines"]), "text": text, "valid": ok,
                        "last_arrival": cur["arrival"]})

    prev = None
    for r in lines:
        if prev != (r["topic"], r["partition"]):
            close()
            cur, prev = None, (r["topic"], r["partition"])
        t = (r["value"] or "").strip()
        if t == "{":
            close()
            cur = {"topic": r["topic"], "partition": r["partition"], "first": r["offset"], "last": r["offset"],
                   "lines": [r["value"]], "arrival": r["arrival_ts"]}
        elif t in ("[", "]"):
            close()
            cur = None
        elif cur is not None and t != "":
            cur["lines"].append(r["value"])
            cur["last"] = r["offset"]
            cur["arrival"] = r["arrival_ts"]
    close()
    return out
