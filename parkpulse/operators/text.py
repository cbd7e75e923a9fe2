"""Word-count style operators over text files read as lines.

Input is a table of whole text files ``(doc_id, text)``.  Lines are cut
inside each row with ``posexplode`` (narrow, no shuffle), so line numbers
come from the file itself and never need a global ordering.  Every count
is a ``groupBy``/``agg`` with a map-side partial aggregate, so a hot token
such as the empty string costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.text import line_tokens, split_lines


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line: ``doc_id``, ``line_no`` (from 1) and ``line``."""
    exploded = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"))
    return exploded.select("doc_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def line_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def first_row(lines: DataFrame) -> DataFrame:
    """First line of the first document, by doc_id then line number.

    Only first lines (one per document) reach the aggregate, a partial
    ``min`` over ``(doc_id, line)``, so no sort of the corpus is needed.
    """
    first = lines.where(F.col("line_no") == 1).agg(F.min(F.struct("doc_id", "line")).alias("f"))
    return first.where(F.col("f").isNotNull()).select("f.doc_id", "f.line")


def matching_line_count(lines: DataFrame, needle: str = "Spark") -> DataFrame:
    return lines.agg(F.lit(needle).alias("needle"),
                     F.count_if(F.col("line").contains(needle)).cast("bigint").alias("lines"))


def lines_containing(lines: DataFrame, needle: str = "the") -> DataFrame:
    return lines.where(F.col("line").contains(needle)).select("doc_id", "line_no", "line")


def max_words_per_line(lines: DataFrame) -> DataFrame:
    return lines.agg(F.max(F.size(line_tokens(F.col("line")))).cast("bigint").alias("max_words"))


def words(lines: DataFrame) -> DataFrame:
    """One row per token of every line (``word``), with the line's token count
    and a flag on the line's first token so line-level figures can be taken
    from the same rows."""
    toks = lines.select("doc_id", "line_no", "line", line_tokens(F.col("line")).alias("_t"))
    return toks.select("doc_id", "line_no", "line", F.size("_t").alias("tokens"),
                       F.posexplode("_t").alias("pos", "word"))


def word_count(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_summary(lines: DataFrame, needle: str = "Spark") -> DataFrame:
    """Line count, first line, lines with ``needle``, widest line and the
    number of distinct words, as one row.

    Three hash-aggregatable parts (line figures, the first line, distinct
    words) each give one row; a union of the three rows and a final
    aggregate put them together without a join.
    """
    line = F.col("line")
    figures = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.contains(needle)).cast("bigint").alias("spark_lines"),
        F.max(F.size(line_tokens(line))).cast("bigint").alias("max_words"))
    first = first_row(lines).select(F.col("line").alias("first_line"))
    distinct = word_count(lines).agg(F.count(F.lit(1)).alias("distinct_words"))
    parts = [figures, first, distinct]
    cols = {"lines": "bigint", "first_line": "string", "spark_lines": "bigint", "max_words": "bigint",
            "distinct_words": "bigint"}
    aligned = [p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])
               for p in parts]
    union = aligned[0].unionByName(aligned[1]).unionByName(aligned[2])
    return union.agg(*[F.max(c).alias(c) for c in cols])
