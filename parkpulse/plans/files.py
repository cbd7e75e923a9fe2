"""Named jobs over text documents, reading files and sealed reading files.

Each function takes ``(spark, base)``: a session and the folder holding the
tables.  Only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.operators import readings as R
from parkpulse.operators import sealed as S
from parkpulse.operators import text as T
from parkpulse.sources.tables import documents, read_table, reading_files, sealed_files, spread, vault_keys


# ---------------------------------------------------------------- text lines

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return T.text_lines(spread(documents(spark, base).select("doc_id", "text"), ["doc_id"]))


def line_count(spark: SparkSession, base: str) -> DataFrame:
    return T.line_count(_lines(spark, base))


def first_row(spark: SparkSession, base: str) -> DataFrame:
    return T.first_row(_lines(spark, base))


def matching_line_count(spark: SparkSession, base: str) -> DataFrame:
    return T.matching_line_count(_lines(spark, base), "Spark")


def lines_containing(spark: SparkSession, base: str) -> DataFrame:
    return T.lines_containing(_lines(spark, base), "the")


def max_words_per_line(spark: SparkSession, base: str) -> DataFrame:
    return T.max_words_per_line(_lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return T.word_count(_lines(spark, base))


def text_summary(spark: SparkSession, base: str) -> DataFrame:
    return T.text_summary(_lines(spark, base), "Spark")


# ------------------------------------------------------------- reading files

def _files(spark: SparkSession, base: str) -> DataFrame:
    return spread(reading_files(spark, base).select("file_id", "body"), ["file_id"])


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_readings(_files(spark, base))


def parse_readings(spark: SparkSession, base: str) -> DataFrame:
    return _tokens(spark, base)


def token_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.token_histogram(_tokens(spark, base))


def threshold_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.reading_histogram(_tokens(spark, base), hi=89)


def range_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.reading_histogram(_tokens(spark, base), lo=80, hi=89)


def reading_histograms(spark: SparkSession, base: str) -> DataFrame:
    return R.reading_histograms(_tokens(spark, base))


def token_total(spark: SparkSession, base: str) -> DataFrame:
    return R.token_total(_files(spark, base))


def text_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.text_stats(_files(spark, base))


def histogram_lines(spark: SparkSession, base: str) -> DataFrame:
    return R.histogram_lines(R.reading_histogram(_tokens(spark, base)))


# ------------------------------------------------------------- sealed files

def _opened(spark: SparkSession, base: str) -> DataFrame:
    return S.open_files(sealed_files(spark, base), vault_keys(spark, base))


def first_key_id(spark: SparkSession, base: str) -> int:
    """The smallest vault key id: the default target for sealing jobs."""
    return vault_keys(spark, base).agg(F.min("key_id")).first()[0]


def decrypt_files(spark: SparkSession, base: str) -> DataFrame:
    return S.decrypt_files(sealed_files(spark, base), vault_keys(spark, base))


def sealed_readings(spark: SparkSession, base: str) -> DataFrame:
    return S.sealed_readings(_opened(spark, base))


def encrypted_histogram(spark: SparkSession, base: str) -> DataFrame:
    return S.encrypted_histogram(_opened(spark, base))


def sealed_file_failures(spark: SparkSession, base: str) -> DataFrame:
    return S.sealed_file_failures(_opened(spark, base))


def encrypt_files(spark: SparkSession, base: str, key_id: int | None = None) -> DataFrame:
    key_id = first_key_id(spark, base) if key_id is None else key_id
    return S.encrypt_files(_files(spark, base), vault_keys(spark, base), key_id)


def rotate_sealed_keys(spark: SparkSession, base: str, target_key_id: int | None = None) -> DataFrame:
    target_key_id = first_key_id(spark, base) if target_key_id is None else target_key_id
    return S.rotate_sealed_keys(sealed_files(spark, base), vault_keys(spark, base), target_key_id)


def reading_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the reading files that are not integer readings."""
    return R.invalid_tokens(_tokens(spark, base))


def sealed_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Every sealed file that does not open, with its key and the reason."""
    return S.failures(_opened(spark, base))


def write_word_counts(spark: SparkSession, base: str, path: str) -> None:
    """The word frequency table of the text corpus, as Parquet."""
    T.word_count(_lines(spark, base)).write.parquet(path)


def reading_file_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Reading files and uploads that are byte copies of another file."""
    both = [read_table(spark, base, name).select(F.lit(name).alias("source"), "file_id", "body", "modified_ts")
            for name in ("reading_files", "reading_uploads")]
    return R.duplicate_files(both[0].unionByName(both[1]))
