"""Sealed reading files: key derivation, opening, sealing and rotation."""

import base64
import hashlib

from pyspark.sql import Row
from pyspark.sql import functions as F

from parkpulse.functions import crypto as C
from parkpulse.operators import sealed as S
from parkpulse.plans import files

# Made-up vault keys for the tests.
KEYS = [Row(key_id=1, passphrase="alpha", digest="md5"), Row(key_id=2, passphrase=" bêta", digest="sha256")]


def _keys(spark):
    return spark.createDataFrame(KEYS, "key_id bigint, passphrase string, digest string")


def _plain_key_iv(passphrase, salt, digest):
    h = getattr(hashlib, digest)
    p = passphrase.encode("utf-8")
    d, out = b"", b""
    while len(out) < 48:
        d = h(d + p + salt).digest()
        out += d
    return out[:32], out[32:48]


def test_key_derivation_matches_plain_python(spark):
    salt = bytes(range(8))
    df = spark.createDataFrame([Row(p="alpha", d="md5"), Row(p=" bêta", d="sha256")], "p string, d string")
    df = df.withColumn("salt", F.lit(salt))
    got = C.with_key_iv(df, "p", F.col("salt"), "d").collect()
    for r in got:
        assert (bytes(r._key), bytes(r._iv)) == _plain_key_iv(r.p, salt, r.d)


def test_seal_then_open(spark):
    # Made-up reading files.
    bodies = spark.createDataFrame([Row(file_id=10, body="80  81  82  "), Row(file_id=11, body="80  81  82  "),
                                    Row(file_id=12, body="")], "file_id bigint, body string")
    sealed = S.encrypt_files(bodies, _keys(spark), 2).collect()
    assert len({r.body for r in sealed}) == 3
    for r in sealed:
        lines = r.body.split("\n")
        assert r.body.endswith("\n") and all(len(l) <= 64 for l in lines)
        assert base64.b64decode(r.body.replace("\n", ""))[:8] == b"Salted__"
    as_table = spark.createDataFrame([Row(file_id=r.file_id, key_id=r.key_id, body=r.body) for r in sealed],
                                     "file_id bigint, key_id bigint, body string")
    opened = {r.file_id: (r.status, r.plaintext) for r in S.decrypt_files(as_table, _keys(spark)).collect()}
    assert opened == {10: ("opened", "80  81  82  "), 11: ("opened", "80  81  82  "), 12: ("opened", "")}
    rotated = S.rotate_sealed_keys(as_table, _keys(spark), 1).collect()
    assert {r.key_id for r in rotated} == {1}
    back = spark.createDataFrame([Row(file_id=r.file_id, key_id=r.key_id, body=r.body) for r in rotated],
                                 "file_id bigint, key_id bigint, body string")
    assert {r.file_id: r.plaintext for r in S.decrypt_files(back, _keys(spark)).collect()} == \
        {k: v[1] for k, v in opened.items()}


def test_failures(spark):
    good = S.encrypt_files(spark.createDataFrame([Row(file_id=1, body="85")], "file_id bigint, body string"),
                           _keys(spark), 1).first().body
    cut = good.replace("\n", "")[:-8]
    rows = [Row(file_id=1, key_id=2, body=good), Row(file_id=2, key_id=None, body=good),
            Row(file_id=3, key_id=9, body=good), Row(file_id=4, key_id=1, body=cut),
            Row(file_id=5, key_id=1, body=base64.b64encode(b"80 81").decode() + "\n"),
            Row(file_id=6, key_id=1, body=good)]
    table = spark.createDataFrame(rows, "file_id bigint, key_id bigint, body string")
    status = {r.file_id: r.status for r in S.decrypt_files(table, _keys(spark)).collect()}
    assert status == {1: "bad_key", 2: "no_key", 3: "no_key", 4: "bad_container", 5: "bad_container", 6: "opened"}
    fails = {(r.key_id, r.status): r.files for r in S.sealed_file_failures(S.open_files(table, _keys(spark))).collect()}
    assert fails == {(2, "bad_key"): 1, (None, "no_key"): 1, (9, "no_key"): 1, (1, "bad_container"): 2}


def test_stored_sealed_files_open(spark, odd):
    status = [r.status for r in files.decrypt_files(spark, odd).collect()]
    assert "opened" in status
    hist = {r.reading: r.n for r in files.encrypted_histogram(spark, odd).collect()}
    assert all(80 <= k <= 89 for k in hist)
