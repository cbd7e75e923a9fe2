"""Text lines, tokens and the word-count summary."""

import re
from collections import Counter

import brute
from pyspark.sql import Row

from parkpulse.operators import text as T
from parkpulse.plans import files


def _plain_lines(base):
    docs = sorted((r["doc_id"], r["text"]) for r in brute.rows(base, "documents") if r["text"] is not None)
    out = []
    for doc_id, t in docs:
        if t == "":
            continue
        body = re.sub(r"(\r\n|\r|\n)\Z", "", t)
        for i, line in enumerate(re.split(r"\r\n|\r|\n", body)):
            out.append((doc_id, i + 1, line))
    return out


def _tokens(line):
    return re.split(r"[ \t\x0b\x0c]+", line)


def test_lines_and_words_match_plain_python(spark, small):
    lines = _plain_lines(small)
    assert files.line_count(spark, small).first().lines == len(lines)
    first = files.first_row(spark, small).first()
    assert (first.doc_id, first.line) == (lines[0][0], lines[0][2])
    assert files.max_words_per_line(spark, small).first().max_words == max(len(_tokens(l)) for _, _, l in lines)
    words = Counter(w for _, _, l in lines for w in _tokens(l))
    assert {r.word: r.n for r in files.word_count(spark, small).collect()} == dict(words)
    got = {(r.doc_id, r.line_no) for r in files.lines_containing(spark, small).collect()}
    assert got == {(d, n) for d, n, l in lines if "the" in l}
    s = files.text_summary(spark, small).first()
    assert (s.lines, s.first_line, s.max_words, s.distinct_words) == (
        len(lines), lines[0][2], max(len(_tokens(l)) for _, _, l in lines), len(words))
    assert s.spark_lines == sum(1 for _, _, l in lines if "Spark" in l)


def test_line_rules(spark):
    # Made-up documents: terminators of every kind, empty text, null text.
    docs = spark.createDataFrame([Row(doc_id=1, text="a\r\nb\rc\n"), Row(doc_id=2, text=""),
                                  Row(doc_id=3, text=None), Row(doc_id=4, text="\n\nx"),
                                  Row(doc_id=0, text=" Spark  sparkle x ")], "doc_id bigint, text string")
    lines = T.text_lines(docs)
    got = sorted((r.doc_id, r.line_no, r.line) for r in lines.collect())
    assert got == [(0, 1, " Spark  sparkle x "), (1, 1, "a"), (1, 2, "b"), (1, 3, "c"),
                   (4, 1, ""), (4, 2, ""), (4, 3, "x")]
    assert T.max_words_per_line(lines).first().max_words == 4
    assert T.matching_line_count(lines).first().lines == 1
    counts = {r.word: r.n for r in T.word_count(lines).collect()}
    assert counts[""] == 4 and counts["sparkle x"] == 1
    assert T.first_row(lines).first().doc_id == 0


def test_text_files_from_disk(spark, tmp_path):
    from parkpulse.operators import readings as R
    from parkpulse.sources.tables import read_reading_files, read_text_files
    # Made-up files on disk.
    (tmp_path / "a.txt").write_text("one two\nthree\n")
    (tmp_path / "r.txt").write_text("80  81  x  ")
    docs = read_text_files(spark, str(tmp_path / "a.txt"))
    assert T.line_count(T.text_lines(docs)).first().lines == 2
    toks = R.parse_readings(read_reading_files(spark, str(tmp_path / "r.txt"))).collect()
    assert [t.reading for t in sorted(toks, key=lambda t: t.position)] == [80, 81, None]
