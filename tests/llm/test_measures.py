"""Quality measures, licence places, shards and mixes against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parkpulse.llm import licenses, mixing, quality, sharding
from parkpulse.sources.tables import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string, size long, score double"

# Made-up rows for the tests: nulls, empty and odd texts, ties, repeated rows, and columns whose names clash.
ODD = [
    (1, None, None, None, None, "h", 1, 0.5),
    (2, "", "en", "a", 0, None, None, None),
    (3, " \n\t ", "en", "a", 3, "h", 2, 0.1),
    (4, "MIT License mit license MIT-license. General public\nlicense", "en", "b", 9, "h", 3, 0.2),
    (4, "MIT License mit license MIT-license. General public\nlicense", "en", "b", 9, "h", 3, 0.2),
    (5, "Relased undr the MIT licence, or liscensed under the GNU General Public License", "en", "b", 9, "h", 3, 0.2),
    (6, "a b c d e a b c d e f g h i j k l m n o p q r s t u v w x y z", "en", None, 9, "h", 3, 0.2),
    (7, "one two three\none two three\n\n\none two three \n é漢🙂 # $ |", "en", "b", 9, "h", 3, 0.2),
    (None, "no id but ten words or more in this text here now", "en", "c", 9, "h", 3, 0.2),
    (8, "same " * 40_000, "en", "c", 9, "h", 3, 0.2),
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def tables(spark, odd_rows, small, odd):
    return [odd_rows, documents(spark, small), documents(spark, odd), odd_rows.limit(0)]


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = set()
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_measures(spark, odd_rows, small, odd):
    for docs in tables(spark, odd_rows, small, odd):
        found = quality.judge(docs).collect()
        expected = Counter((r.doc_id, *plain_quality(r.text)) for r in docs.collect())
        assert Counter(tuple(r)[:7] for r in found) == expected
        assert not any(r.kept and r.base_failed for r in found)


def test_quality_keeps_spotless_text_of_a_bad_host(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad", "same words " * 30) for i in range(200)] + [(900, "bad", clean), (901, "good", clean)]
    marked = clean.replace(" ", "# ")
    rows += [(902, "bad", marked), (903, "good", marked)] + [(1000 + i, "good", f"{i} {clean}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.judge(docs).collect() if r.kept}
    assert {900, 901, 903} <= kept and 902 not in kept
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept
    assert quality.keep_good(docs).columns == docs.columns


def test_a_host_is_not_judged_by_one_document(spark):
    # Made-up hosts of one document each; every tenth text breaks one minor rule.
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"host{i}", clean.replace(" ", "# ") if i % 10 == 0 else clean) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert quality.judge(docs).where("kept").count() == 600
    # Chance alone spreads the rates of small hosts: the prior stays strong. Real differences weaken it.
    assert quality.prior_strength(0.1, 0.09 / 4, 1 / 4) == quality.MOST_STRENGTH
    assert quality.prior_strength(0.1, 0.05, 1 / 100) < 3


def plain_phrases(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        phrase = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(phrase)] == phrase:
                starts.append(i)
                labels.add(label)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_license_phrases(spark, odd_rows, small, odd):
    for docs in tables(spark, odd_rows, small, odd):
        found = licenses.scan_documents(docs).collect()
        assert Counter(tuple(r)[:6] for r in found) == Counter((r.doc_id, *plain_phrases(r.text)) for r in docs.collect())
        for r in found:
            assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
            assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_license_notices_with_errors():
    def labels(text):
        return licenses.scan(text)[5]

    assert labels("Relased undr the MIT licence") == "mit"
    assert labels("xx liscensed under the GNU Genral Public License yy") == "gpl"
    assert labels("Licensed under CC BY-NC 4.0.") == "cc-by-nc"
    assert labels("he was released under the bridge near the license office") == ""
    for other in ("gpl", "new", "bsl", "isc"):
        assert labels(f"released under the {other} license") == ""
    assert labels("relesed under the bsd licence") == "bsd" and labels("licensed under cc by nd 4 0") == ""
    assert labels("licensed under the cpal license version 2 0") == ""
    assert labels("licensed under the apachee license version 2 0") == "apache"
    assert labels("under the GNU; licensed under the GNU Affero General Public License") == "agpl,gpl"
    assert labels("licensed under the gnu leser general public license") == "gpl,lgpl"
    assert labels("Licensed under CC BY-NC-SA 4.0.") == "cc-by-nc-sa"
    many = licenses.scan("released under the mit licence by us. " * 4000)  # made-up text that repeats a notice
    assert len(many[7]) == 4000 and many[7][-1]["first_word"] == 7 * 3999
    notice = licenses.scan("one two Released undr the MIT licence. end")[7][0]
    assert (notice["first_word"], notice["last_word"], notice["errors"]) == (2, 6, 2)


def test_shards(spark, odd_rows, small, odd):
    for docs in tables(spark, odd_rows, small, odd):
        rows = sharding.shard_documents(docs).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
            (d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs.collect())
        slots, places = defaultdict(list), defaultdict(set)
        for r in rows:
            slots[r.shard].append(r.slot)
            places[r.doc_id].add((r.shard, r.grown_shard))
            assert r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8 and r.law == "key"
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(p) == 1 for p in places.values())


def test_shard_sizes_follow_weights_and_moves_stay_in_changed_subtrees(spark):
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id")
    tree = [[{0: 1.0, 1: 1.0}, {2: 2.0}], [{3: 4.0}]]
    heavier = [[{0: 1.0, 1: 3.0}, {2: 2.0}], [{3: 4.0}]]
    placed = sharding.place(sharding.place(docs, tree, "doc_id", "before"), heavier, "doc_id", "after")
    moves = Counter((r.before, r.after) for r in placed.collect())
    sizes = Counter()
    for (before, _), n in moves.items():
        sizes[before] += n
    assert all(abs(sizes[s] / 40_000 - w / 8) < 0.01 for s, w in {0: 1, 1: 1, 2: 2, 3: 4}.items())
    # Shard 1, its rack and its region gained weight: nothing leaves them, and the other shards exchange nothing.
    for before, after in moves:
        assert before == after or (before, after) == (0, 1) or before == 2 and after < 2 or before == 3


def plain_targets(sizes):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        rest = [n for n in names if n not in full]
        total = sum(weight[n] for n in rest)
        over = [n for n in rest if left * weight[n] / total > 3 * sizes[n]]
        if not over:
            return full | {n: left * weight[n] / total for n in rest}
        for n in over:
            full[n] = 3.0 * sizes[n]
        left = sum(sizes.values()) - sum(full.values())


def test_mix(spark, odd_rows, small, odd):
    for docs in tables(spark, odd_rows, small, odd):
        source = dict()
        sizes, taken, longest = Counter(), Counter(), Counter()
        plain = docs.collect()
        for d in plain:
            n = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
            source[d.doc_id] = d.source
            sizes[d.source] += n
            longest[d.source] = max(longest[d.source], n)
        rows = mixing.mix(docs).collect()
        assert len(rows) == len(plain)
        targets = plain_targets(sizes) if plain else {}
        for r in rows:
            s = source[r.doc_id]
            assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
            assert 0 <= r.taken <= 3 * r.size
            taken[s] += r.taken
        for s, target in targets.items():
            # Rows that are stored twice enter together.
            repeats = longest[s] * (len(plain) - len({d.doc_id for d in plain}))
            assert abs(taken[s] - target) <= longest[s] / 2 + 1 + repeats
        assert Counter(rows) == Counter(mixing.mix(docs.repartition(5)).collect())
        copies = mixing.mixed(docs)
        assert copies.columns == docs.columns
        assert Counter(r.doc_id for r in copies.collect()) == sum(
            (Counter({r.doc_id: r.taken // r.size}) for r in rows if r.taken), Counter())


def test_mix_order_spreads_over_chunks(spark):
    rows = spark.range(20_000).select(mixing._position(F.col("id"), F.lit(500), 0)["at"].alias("at"))
    counts = [r["count"] for r in rows.groupBy((F.col("at") * 20 / mixing.SPAN).cast("int")).count().collect()]
    assert len(counts) == 20 and max(counts) < 1.5 * min(counts)
