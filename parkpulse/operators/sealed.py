"""Sealed reading files: open, re-seal, export and read them.

The key table is joined on ``key_id`` (a tiny dimension; Spark broadcasts
it from its size statistics), and every cryptographic step is a built-in
expression evaluated inside the scan's stage, so no plaintext ever leaves
the executors or is written to storage by these operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions import crypto as C
from parkpulse.operators.readings import parse_readings, reading_histogram

OPENED = "opened"


def _with_key(files: DataFrame, keys: DataFrame, key_col: str = "key_id") -> DataFrame:
    k = keys.select(F.col("key_id").alias("_kid"), F.col("passphrase").alias("_pass"),
                    F.col("digest").alias("_digest"))
    return files.join(k, files[key_col] == k["_kid"], "left")


def open_files(sealed: DataFrame, keys: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sealed file: ``file_id, key_id, status, plaintext``.

    Status is 'opened', 'no_key' (no matching key), 'bad_container'
    (not base64, no header, ciphertext not whole blocks) or 'bad_key'
    (padding or plaintext check failed).
    """
    extra = [F.col(c).alias(f"_keep_{c}") for c in keep]
    j = _with_key(sealed.select("file_id", "key_id", "body", *extra), keys)
    kept = [f"_keep_{c}" for c in keep]
    raw = j.select("file_id", "key_id", "_pass", "_digest", *kept,
                   C.container_bytes(F.col("body")).alias("_raw"))
    ok = raw.select("*", C.container_ok(F.col("_raw")).alias("_ok"))
    keyed = C.with_key_iv(ok, "_pass", C.salt_of(F.col("_raw")), "_digest")
    dec = keyed.select("file_id", "key_id", "_pass", "_ok", *kept,
                       F.when(F.col("_ok") & F.col("_pass").isNotNull(),
                              C.decrypt(F.col("_raw"), F.col("_key"), F.col("_iv"))).alias("_plain"))
    checked = dec.select("file_id", "key_id", "_pass", "_ok", "_plain", *kept,
                         C.plaintext_ok(F.col("_plain")).alias("_valid"))
    status = (F.when(F.col("_pass").isNull(), F.lit("no_key"))
              .when(~F.col("_ok"), F.lit("bad_container"))
              .when(~F.col("_valid"), F.lit("bad_key"))
              .otherwise(F.lit(OPENED)))
    return checked.select("file_id", "key_id", status.alias("status"),
                          F.when(status == OPENED, F.col("_plain").cast("string")).alias("plaintext"),
                          *[F.col(f"_keep_{c}").alias(c) for c in keep])


def decrypt_files(sealed: DataFrame, keys: DataFrame) -> DataFrame:
    return open_files(sealed, keys).select("file_id", "status", "plaintext")


def failures(opened: DataFrame) -> DataFrame:
    """Files that did not open, with the reason (for the failure report).

    The status test is an aggregate over (file, key, status) rows: a plain
    filter would be pushed back into the decryption projection and inline
    the whole key derivation into its condition.
    """
    flagged = opened.groupBy("file_id", "key_id", "status").agg(
        F.count_if(F.col("status") != OPENED).alias("_failed"))
    return flagged.where(F.col("_failed") > 0).select("file_id", "key_id", "status")


def sealed_file_failures(opened: DataFrame) -> DataFrame:
    """Files that did not open, per key and reason.

    The status test is an aggregate (a filter on it would be pushed back
    into the decryption projection and evaluate it twice).
    """
    counts = opened.groupBy("key_id", "status").agg(
        F.count_if(F.col("status") != OPENED).cast("bigint").alias("files"))
    return counts.where(F.col("files") > 0)


def sealed_readings(opened: DataFrame) -> DataFrame:
    """Tokens of opened files; the plaintext of any other file is null and
    explodes to nothing."""
    return parse_readings(opened.select("file_id", F.col("plaintext").alias("body")))


def encrypted_histogram(opened: DataFrame, lo: int = 80, hi: int = 89) -> DataFrame:
    return reading_histogram(sealed_readings(opened), lo, hi)


def _seal_with(df: DataFrame, plain_col: str) -> DataFrame:
    """Add ``_body``, a fresh container of ``plain_col`` under ``_pass``/``_digest``."""
    salted = df.select("*", C.random_salt().alias("_salt"))
    keyed = C.with_key_iv(salted, "_pass", F.col("_salt"), "_digest")
    sealed = keyed.select("*", C.seal(F.col(plain_col), F.col("_salt"), F.col("_key"), F.col("_iv")).alias("_body"))
    return sealed.drop("_salt", "_key", "_iv")


def _reopen(df: DataFrame, body: str) -> DataFrame:
    """Add ``_back``: ``body`` opened again under ``_pass``/``_digest``."""
    raw = df.select("*", C.container_bytes(F.col(body)).alias("_raw2"))
    keyed = C.with_key_iv(raw, "_pass", C.salt_of(F.col("_raw2")), "_digest", "_key2", "_iv2")
    back = keyed.select("*", C.decrypt(F.col("_raw2"), F.col("_key2"), F.col("_iv2")).alias("_back"))
    return back.drop("_raw2", "_key2", "_iv2")


def encrypt_files(files: DataFrame, keys: DataFrame, key_id: int) -> DataFrame:
    """Seal every non-null file body under vault key ``key_id``, fresh salt per file."""
    f = files.where(F.col("body").isNotNull()).select("file_id", "body", F.lit(key_id).cast("bigint").alias("key_id"))
    sealed = _seal_with(_with_key(f, keys).where(F.col("_pass").isNotNull()), "body")
    return sealed.select("file_id", "key_id", F.col("_body").alias("body"))


def rotate_sealed_keys(sealed: DataFrame, keys: DataFrame, target_key_id: int) -> DataFrame:
    """Re-seal every opened file under ``target_key_id``.

    The new body is opened again in the same row and is used only when it
    gives back the same plaintext; otherwise the file keeps its old key and
    body.  Files that do not open are passed through unchanged.
    """
    opened = open_files(sealed.withColumn("_old_body", F.col("body")), keys, keep=("_old_body",))
    target = opened.select("*", F.lit(target_key_id).cast("bigint").alias("_target"))
    withkey = _with_key(target, keys, "_target")
    # Files that did not open have a null plaintext, so their new body is null.
    resealed = _seal_with(withkey, "plaintext")
    both = _reopen(resealed, "_body").select("*", (F.col("_back").cast("string") == F.col("plaintext")).alias("_verified"))
    swap = (F.col("status") == OPENED) & F.coalesce(F.col("_verified"), F.lit(False))
    return both.select(
        "file_id", F.col("key_id").alias("old_key_id"), "status",
        F.when(swap, F.col("_target")).otherwise(F.col("key_id")).alias("key_id"),
        F.when(swap, F.col("_body")).otherwise(F.col("_old_body")).alias("body"),
    )
