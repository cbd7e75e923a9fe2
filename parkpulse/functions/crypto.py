"""The salted password container, built from Spark's own expressions.

A sealed file is base64 text of ``'Salted__' + salt(8) + ciphertext``.
The ciphertext is AES-256-CBC with PKCS#7 padding.  Key and IV come from
the passphrase and salt by digest chaining: ``D1 = H(P + salt)``,
``Dn = H(Dn-1 + P + salt)``; the key is bytes 1-32 and the IV bytes 33-48
of ``D1 D2 D3``.  ``H`` is MD5 or SHA-256.  This derivation is weak and
exists for compatibility with files sealed by the common command-line
tool; it is not a recommendation.

Passphrases enter only as columns (joined from the key table), never as
literals, so they do not show in query plans or logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAGIC = "Salted__"
# Base64 text with line breaks removed: alphabet characters, then at most
# two '=' of padding.  Length must also be a multiple of four.
BASE64_TEXT = "^[A-Za-z0-9+/]*={0,2}$"
# Plaintext may hold printable characters, tab, CR and LF only.
PRINTABLE_TEXT = "(?U)^[\\p{Print}\\t\\r\\n]*$"
LINE_WIDTH = 64


def _digest(data: Column, digest: Column) -> Column:
    return F.when(digest == "md5", F.unhex(F.md5(data))).when(digest == "sha256", F.unhex(F.sha2(data, 256)))


def with_key_iv(df: DataFrame, passphrase: str, salt: Column, digest: str,
                key: str = "_key", iv: str = "_iv") -> DataFrame:
    """Add the AES key (32 bytes) and IV (16 bytes) derived from the
    passphrase, salt and digest columns.

    Each digest round is its own projection, so the generated code stays
    small instead of nesting every earlier round inside the next.
    """
    p = F.encode(F.col(passphrase), "UTF-8")
    step = df.select("*", salt.alias("_kdf_salt"))
    step = step.select("*", _digest(F.concat(p, F.col("_kdf_salt")), F.col(digest)).alias("_kdf_d1"))
    step = step.select("*", _digest(F.concat(F.col("_kdf_d1"), p, F.col("_kdf_salt")), F.col(digest)).alias("_kdf_d2"))
    step = step.select("*", _digest(F.concat(F.col("_kdf_d2"), p, F.col("_kdf_salt")), F.col(digest)).alias("_kdf_d3"))
    material = F.concat(F.col("_kdf_d1"), F.col("_kdf_d2"), F.col("_kdf_d3"))
    out = step.select("*", F.substring(material, 1, 32).alias(key), F.substring(material, 33, 16).alias(iv))
    return out.drop("_kdf_salt", "_kdf_d1", "_kdf_d2", "_kdf_d3")


def container_bytes(body: Column) -> Column:
    """Strictly decoded container bytes, or null when the text is not base64."""
    text = F.regexp_replace(body, "[\r\n]", "")
    ok = text.rlike(BASE64_TEXT) & (F.length(text) % 4 == 0)
    return F.when(ok, F.unbase64(text))


def container_ok(raw: Column) -> Column:
    """Header present and ciphertext a positive multiple of 16 bytes."""
    n = F.octet_length(raw)
    return (raw.isNotNull() & (n >= 32) & (F.substring(raw, 1, 8) == F.encode(F.lit(MAGIC), "UTF-8"))
            & ((n - 16) % 16 == 0))


def salt_of(raw: Column) -> Column:
    return F.substring(raw, 9, 8)


def ciphertext_of(raw: Column) -> Column:
    return F.substring(raw, 17, F.octet_length(raw) - 16)


def decrypt(raw: Column, key: Column, iv: Column) -> Column:
    """Plaintext bytes, or null when the padding is not valid.

    Spark's CBC functions expect the IV in front of the ciphertext.
    """
    return F.try_aes_decrypt(F.concat(iv, ciphertext_of(raw)), key, F.lit("CBC"), F.lit("PKCS"))


def plaintext_ok(plain: Column) -> Column:
    """Decrypted bytes are UTF-8 text of printable characters and line space."""
    text = plain.cast("string")
    return plain.isNotNull() & F.is_valid_utf8(text) & text.rlike(PRINTABLE_TEXT)


def random_salt() -> Column:
    """Eight random bytes, drawn per row.  Evaluate it once in a projection
    of its own before using it twice."""
    return F.substring(F.unhex(F.sha2(F.concat(F.uuid(), F.uuid()), 256)), 1, 8)


def wrap_lines(b64: Column, width: int = LINE_WIDTH) -> Column:
    """Base64 text cut into lines of ``width`` characters, each ending in '\\n'."""
    flat = F.regexp_replace(b64, "[\r\n]", "")
    return F.regexp_replace(flat, f"(.{{1,{width}}})", "$1\n")


def seal(plain: Column, salt: Column, key: Column, iv: Column) -> Column:
    """Container text for ``plain`` (string) under an already derived key and IV."""
    out = F.aes_encrypt(F.encode(plain, "UTF-8"), key, F.lit("CBC"), F.lit("PKCS"), iv)
    ct = F.substring(out, 17, F.octet_length(out) - 16)
    return wrap_lines(F.base64(F.concat(F.encode(F.lit(MAGIC), "UTF-8"), salt, ct)))
