"""Reading-file operators: tokens, integer readings and their histograms.

A reading file is one row ``(file_id, body)``.  Tokens are cut inside the
row (narrow); histograms are ``groupBy(reading).count()`` with a map-side
partial aggregate, so a value that makes up a third of all readings costs
each task one partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.text import body_pieces, newline_count, reading_tokens, reading_value, wc_words
from parkpulse.session import stored

# Files longer than this many characters are cut into pieces of this size,
# which are spread over the cluster, so one huge file is not one task.
PIECE_CHARS = 1 << 20


def parse_readings(files: DataFrame, body_col: str = "body", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per token: ``file_id, position, token, reading, valid``.

    Bodies are cut into pieces at separator boundaries.  A file that fits in
    half a piece is tokenised where it was read; pieces of larger files are
    hash-partitioned on (file, piece) so a file holding a third of all
    readings is tokenised by many tasks, and each piece's first position
    comes from a small running count of tokens per piece.  A null body gives
    no rows (no filter is needed, which would otherwise be pushed into, and
    re-evaluate, whatever projection made the body).
    """
    pieces = files.select("file_id", F.posexplode(body_pieces(F.col(body_col), piece_chars)).alias("piece_no", "piece"))
    large = (F.col("piece_no") > 0) | (F.length("piece") * 2 >= piece_chars)
    local = pieces.where(~large).select("file_id", "piece_no", F.lit(0).cast("bigint").alias("_first"),
                                        reading_tokens(F.col("piece")).alias("_toks"))
    spread = pieces.where(large).repartition("file_id", "piece_no").select(
        "file_id", "piece_no", reading_tokens(F.col("piece")).alias("_toks"))
    counts = spread.select("file_id", "piece_no", F.size("_toks").alias("_n"))
    before = Window.partitionBy("file_id").orderBy("piece_no").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("file_id", "piece_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint")
                           .alias("_first"))
    placed = spread.join(firsts, ["file_id", "piece_no"]).select("file_id", "piece_no", "_first", "_toks")
    toks = local.unionByName(placed).select(
        "file_id", "_first", F.posexplode("_toks").alias("_pos", "token"))
    return toks.select("file_id", (F.col("_first") + F.col("_pos")).cast("bigint").alias("position"), "token",
                       reading_value(F.col("token")).alias("reading")
                       ).withColumn("valid", F.col("reading").isNotNull())


def invalid_tokens(tokens: DataFrame) -> DataFrame:
    """Quarantine: tokens that are not integer readings, with their place."""
    return tokens.where(~F.col("valid")).select("file_id", "position", "token")


def token_histogram(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def reading_histogram(tokens: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Occurrences of each valid reading, optionally within ``[lo, hi]``.

    The range filter runs before the aggregate, so only matching readings
    reach the shuffle.
    """
    r = F.col("reading")
    cond = r.isNotNull()
    if lo is not None:
        cond = cond & (r >= lo)
    if hi is not None:
        cond = cond & (r <= hi)
    return tokens.where(cond).groupBy("reading").agg(F.count(F.lit(1)).alias("n"))


def reading_histograms(tokens: DataFrame, threshold: int = 89, lo: int = 80, hi: int = 89) -> DataFrame:
    """Full histogram with the threshold and range flags."""
    hist = reading_histogram(tokens)
    r = F.col("reading")
    return hist.select("reading", "n", (r <= threshold).alias("le_89"), r.between(lo, hi).alias("in_80_89"))


def token_total(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Tokens and valid tokens per file, counted inside the row (no explode)."""
    b = F.col(body_col)
    toks = reading_tokens(b)
    valid = F.filter(toks, lambda t: reading_value(t).isNotNull())
    return files.select(
        "file_id",
        F.when(b.isNotNull(), F.size(toks)).cast("bigint").alias("tokens"),
        F.when(b.isNotNull(), F.size(valid)).cast("bigint").alias("valid_tokens"),
    )


def text_stats(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Newlines, words and UTF-8 bytes per file, as ``wc`` counts them."""
    b = F.col(body_col)
    return files.where(b.isNotNull()).select(
        "file_id",
        newline_count(b).cast("bigint").alias("newlines"),
        wc_words(b).cast("bigint").alias("words"),
        F.octet_length(b).cast("bigint").alias("bytes"),
    )


def histogram_lines(hist: DataFrame) -> DataFrame:
    """``'value: count'`` text lines of a reading histogram."""
    return hist.select(F.format_string("%d: %d", F.col("reading"), F.col("n")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row as a new text folder."""
    lines.write.text(path)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose bodies equal another file's byte for byte, with their group's size and first file.

    ``files`` has ``source, file_id, body, modified_ts``.  Bodies are read once and reduced to a
    digest; only digests, sizes and names move between tasks.
    """
    hashed = stored(files.where(F.col("body").isNotNull()).select(
        "source", "file_id", "modified_ts", F.sha2("body", 256).alias("content_hash"), F.octet_length("body").cast("bigint").alias("bytes")))
    groups = hashed.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("files"), F.min(F.struct("modified_ts", "source", "file_id")).alias("_first")).where("files > 1")
    is_first = (F.col("source") == F.col("_first.source")) & (F.col("file_id") == F.col("_first.file_id"))
    return hashed.join(groups, "content_hash").select("source", "file_id", "content_hash", "files", "bytes", is_first.alias("is_first"))
