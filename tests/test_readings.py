"""Reading tokens, histograms and per-file counts."""

import re
from collections import Counter

import brute
from pyspark.sql import Row

from parkpulse.operators import readings as R
from parkpulse.plans import files

# Java's Unicode white space (what the tokenizer splits on), plus commas.
SEPARATORS = re.compile("[,\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _value(tok):
    if re.fullmatch(r"[+-]?[0-9]+", tok, re.ASCII):
        v = int(tok)
        return v if -2**63 <= v < 2**63 else None
    return None


def _plain_tokens(base):
    out = []
    for r in brute.rows(base, "reading_files"):
        if r["body"] is None:
            continue
        toks = [t for t in SEPARATORS.split(r["body"]) if t != ""]
        out += [(r["file_id"], i, t, _value(t)) for i, t in enumerate(toks)]
    return out


def test_tokens_match_plain_python(spark, odd):
    expected = _plain_tokens(odd)
    got = sorted((r.file_id, r.position, r.token, r.reading) for r in files.parse_readings(spark, odd).collect())
    assert got == sorted(expected)
    hist = Counter(v for *_, v in expected if v is not None)
    assert {r.reading: r.n for r in files.reading_histograms(spark, odd).collect()} == dict(hist)
    assert {r.reading: r.n for r in files.range_histogram(spark, odd).collect()} == \
        {k: n for k, n in hist.items() if 80 <= k <= 89}
    assert {r.reading: r.n for r in files.threshold_histogram(spark, odd).collect()} == \
        {k: n for k, n in hist.items() if k <= 89}
    lines = {r.line for r in files.histogram_lines(spark, odd).collect()}
    assert lines == {f"{k}: {n}" for k, n in hist.items()}
    totals = files.token_total(spark, odd).collect()
    assert sum(r.tokens or 0 for r in totals) == len(expected)


def test_token_rules(spark):
    # Made-up reading files with every kind of bad token.
    body = "089, +90 -7 85.5 0x5A ８９ n/a 99999999999999999999 81\r\n82,,83  "
    df = spark.createDataFrame([Row(file_id=1, body=body), Row(file_id=2, body=""), Row(file_id=3, body=None)],
                               "file_id bigint, body string")
    toks = R.parse_readings(df).orderBy("position").collect()
    assert [t.token for t in toks] == ["089", "+90", "-7", "85.5", "0x5A", "８９", "n/a",
                                       "99999999999999999999", "81", "82", "83"]
    assert [t.reading for t in toks] == [89, 90, -7, None, None, None, None, None, 81, 82, 83]
    tt = {r.file_id: (r.tokens, r.valid_tokens) for r in R.token_total(df).collect()}
    assert tt == {1: (11, 6), 2: (0, 0), 3: (None, None)}
    stats = {r.file_id: (r.newlines, r.words, r.bytes) for r in R.text_stats(df).collect()}
    assert stats[1][0] == 1 and stats[1][2] == len(body.encode("utf-8")) and 3 not in stats


def test_large_files_cut_into_pieces(spark, odd):
    # Pieces of 64 characters force every file through the spread path; the
    # tokens and their positions must not change.
    base = files._files(spark, odd)
    whole = sorted(tuple(r) for r in R.parse_readings(base).collect())
    cut = sorted(tuple(r) for r in R.parse_readings(base, piece_chars=64).collect())
    assert cut == whole
    df = spark.createDataFrame([Row(file_id=1, body="1" * 200 + ", 2,3 " + "x" * 70)], "file_id bigint, body string")
    toks = [(r.position, r.token) for r in R.parse_readings(df, piece_chars=64).orderBy("position").collect()]
    assert toks == [(0, "1" * 200), (1, "2"), (2, "3"), (3, "x" * 70)]
