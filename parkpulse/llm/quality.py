"""Text quality rules with a say for the host a document comes from.

Every text is measured by itself.  The share of rule failures of each host is
drawn towards the overall share with a beta prior that is estimated from all
hosts, so a host with few documents is not judged by chance.  The host's
verdict then decides how strict the rules are for its documents: a host that
mostly fails loses the allowance of one minor failure.

A document that breaks no rule is always kept, whatever its host.

Defined results: a null text counts as empty and fails.  A null host is a
host of its own.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkpulse.llm.common import pin, with_small_side

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words that make a repeated passage

FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated passages
MOST_SYMBOLS = 30  # symbols for 100 words
MOST_DUPLICATE_LINES = 30  # percent of lines
FAILING_HOST = 0.5  # share of failures above which a host is not trusted
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0  # documents that the prior weighs

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _drop(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``_m`` with the measures of each text; all other columns stay as they are."""
    row = documents.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(_drop(line, SPACES)) > 0)
    row = row.select("*", F.array_remove(F.split("_text", "[ \\t\\n\\x0B\\f\\r]+"), "").alias("_words"),
                     lines.alias("_lines"))
    n = F.size("_words")

    def passage(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])

    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), passage))
    row = row.select("_row", "_text", "_lines", n.cast("long").alias("_n"), windows.alias("_windows"))
    # Most texts repeat nothing and need no sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    row = row.select("*", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    found_again = F.filter("_sorted", lambda w, j: F.coalesce(w["h"] == F.get("_sorted", j - 1)["h"], F.lit(False)) | F.coalesce(
        w["h"] == F.get("_sorted", j + 1)["h"], F.lit(False)))
    row = row.select("*", F.sort_array(F.transform(found_again, lambda w: w["i"])).alias("_places"))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate("_places", start, lambda a, p: F.struct(
        p.alias("last"), (a["words"] + F.least(F.lit(WINDOW), p - a["last"])).alias("words")), lambda a: a["words"])
    return row.select("_row.*", F.struct(
        F.col("_n").alias("n_words"),
        F.length(_drop(F.col("_text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(_drop(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines")).alias("_m"))


def fails_outright(m: Column) -> Column:
    """Too short, or mostly repetition."""
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def minor_failures(m: Column) -> Column:
    """Number of minor rules that a text breaks."""
    return ((100 * m["n_symbols"] > MOST_SYMBOLS * m["n_words"]).cast("int")
            + (100 * m["n_dup_lines"] > MOST_DUPLICATE_LINES * m["n_lines"]).cast("int"))


def prior_strength(mean: float, spread: float, chance: float) -> float:
    """How many documents the prior weighs, by the method of moments.

    ``spread`` is the variance of the hosts' failure rates and ``chance`` the
    mean of 1 / documents.  Small hosts differ by chance alone; only what is
    beyond that tells hosts apart.  Whatever the estimate, a single failure
    never makes a host untrusted.
    """
    single = mean * (1 - mean)  # variance of one document
    between = (spread - single * chance) / (1 - chance) if chance < 1 else 0.0
    strength = min(MOST_STRENGTH, single / between - 1) if between > 0 else MOST_STRENGTH
    return max(strength, (1 - FAILING_HOST) / (FAILING_HOST - mean) if mean < FAILING_HOST else 0.0, LEAST_STRENGTH)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """From ``host`` and ``failed`` of every document: ``host``, its shrunk
    ``failure_rate``, and whether the host is ``trusted``."""
    hosts = pin(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("f")))
    rate = F.col("f") / F.col("n")
    overall = hosts.agg((F.sum("f") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("spread"),
                        F.avg(1 / F.col("n")).alias("chance")).first()
    strength = prior_strength(overall.mean or 0.0, overall.spread or 0.0, overall.chance or 1.0)
    mean = overall.mean or 0.0
    shrunk = (F.col("f") + strength * mean) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk <= FAILING_HOST).alias("trusted"))


def kept(m: Column, trusted: Column) -> Column:
    """The verdict, as one comparison of the document with its host: a filter
    on the measures alone would be moved below them and work them out again."""
    return 10 * fails_outright(m).cast("int") + minor_failures(m) <= F.when(trusted, 1).otherwise(0)


def judge(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of every document, one row each."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(host).alias("host"))
    rows = pin(measured(rows).select("doc_id", "host", "_m"))
    m = F.col("_m")
    hosts = host_verdicts(rows.select("host", (fails_outright(m) | (minor_failures(m) > 0)).alias("failed")))
    hosts = hosts.withColumnRenamed("host", "_host")
    joined = with_small_side(rows, hosts, F.col("host").eqNullSafe(F.col("_host")))
    return joined.select("doc_id", *[m[c].alias(c) for c in MEASURES], fails_outright(m).alias("base_failed"),
                         kept(m, F.col("trusted")).alias("kept"), F.col("failure_rate").alias("host_failure_rate"))


def keep_good(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    m = F.col("_m")
    narrow = pin(measured(documents.select(F.col(text).alias("text"), F.col(host).alias("host"))).select("host", "_m"))
    hosts = host_verdicts(narrow.select("host", (fails_outright(m) | (minor_failures(m) > 0)).alias("failed")))
    hosts = hosts.select(F.struct("host", "trusted").alias("_h"))
    joined = with_small_side(measured(documents, text), hosts, F.col(host).eqNullSafe(F.col("_h.host")))
    return joined.where(kept(m, F.col("_h.trusted"))).select(*[F.col(f"`{c}`") for c in documents.columns])
