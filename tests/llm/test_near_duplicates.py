"""Near-duplicate groups against all pairs."""

import random
import re
from collections import defaultdict

from parkpulse.llm import near_duplicates
from parkpulse.llm.near_duplicates import group_duplicates, groups, keep_one
from parkpulse.sources.tables import documents


def plain_groups(rows):
    """Group of every row by comparing all pairs of texts that share a passage."""
    passages, where = [], defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        passages.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)})
        for p in passages[-1]:
            where[p].append(i)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    equal = {}
    for i, (_, text) in enumerate(rows):
        if text is not None:
            parent[root(i)] = root(equal.setdefault(text, i))
    pairs = {(a, b) for same in where.values() for a in same for b in same if a < b}
    for a, b in pairs:
        shared = len(passages[a] & passages[b])
        if shared >= 0.8 * len(passages[a] | passages[b]):
            parent[root(a)] = root(b)
    out = defaultdict(set)
    for i, (doc_id, _) in enumerate(rows):
        out[root(i)].add(doc_id)
    return sorted(sorted(g) for g in out.values())


def found_groups(df):
    out = defaultdict(set)
    for r in group_duplicates(df).collect():
        out[r.class_id].add(r.doc_id)
    assert all(min(g) == name for name, g in out.items())
    return sorted(sorted(g) for g in out.values())


def test_matches_all_pairs(spark, small):
    docs = documents(spark, small)
    assert found_groups(docs) == plain_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_edited_copies_and_shared_passages(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = " ".join(rng.choices(vocabulary, k=60))  # a passage that unrelated texts share
    rows = [(i, common + " " + " ".join(rng.choices(vocabulary, k=120))) for i in range(150)]
    base = rng.choices(vocabulary, k=200)
    for i in range(150, 300):  # one large group of copies with one or two changed words
        words = list(base)
        for at in rng.sample(range(200), rng.choice((1, 2))):
            words[at] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(400, rows[0][1]), (401, rows[0][1].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(docs) == plain_groups(rows)


def test_copies_that_only_their_base_holds_together(spark):
    # Made-up texts: each copy has its own edits, so it is close to the base and less so to the other copies.
    rng = random.Random(8)
    rows = []
    for group in range(12):
        base = [f"g{group}w{i}" for i in range(300)]
        rows.append((100 * group, " ".join(base)))
        for i in range(1, 25):
            words = list(base)
            for at in rng.sample(range(4, 296), 6):
                words[at] = f"edit{i}at{at}"
            rows.append((100 * group + i, " ".join(words)))
    # Chains in which only neighbours are alike.
    for chain in range(20):
        words = [f"c{chain}w{i}" for i in range(400)]
        rows += [(5000 + 10 * chain + i, " ".join(words[25 * i:25 * i + 250])) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain_groups(rows)
    assert len(expected) == 32
    assert found_groups(docs) == expected


def test_large_group_is_not_expanded_into_pairs(spark, monkeypatch):
    # Made-up copies of one text: half are close to it, half have so many edits that they are like no other.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 401):
        words = list(base)
        for at in rng.sample(range(150), 1 + i % 2 * 5):
            words[at] = f"edit{i}at{at}"
        rows.append((i, " ".join(words)))
    aligned_pairs = []
    compare = near_duplicates.compare

    def counted(pairs, texts):
        aligned_pairs.append(pairs.count())
        return compare(pairs, texts)

    monkeypatch.setattr(near_duplicates, "compare", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(docs) == plain_groups(rows)
    assert sum(aligned_pairs) < 4 * len(rows)


def test_short_texts_with_added_words(spark):
    # Made-up texts of 8 to 30 words, each with a copy that has one or two more words at an end.
    rows = []
    for length in range(8, 31):
        for added in (1, 2):
            for k in range(5):
                words = [f"t{length}a{added}k{k}w{i}" for i in range(length + added)]
                rows += [(len(rows), " ".join(words[:length] if k % 2 else words[added:])), (len(rows) + 1, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(docs) == plain_groups(rows)


def test_odd_rows(spark):
    # Made-up rows: nulls, empty, short and very long texts, repeated rows, a column named like an internal one.
    long = " ".join(f"x{i % 977}y{i % 1013}" for i in range(60_000))
    rows = [(1, None, 1), (2, None, 1), (3, "", 1), (4, "", 1), (5, "two words", 2), (6, "two  words", 2),
            (7, "two words", 2), (7, "two words", 2), (8, long, 3), (9, long + " end", 3), (10, "a a a a a a a a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    assert found_groups(docs) == [[1], [2], [3, 4], [5, 7], [6], [8, 9], [10]]
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 8, 10]
    assert found_groups(docs.limit(0)) == [] and keep_one(docs.limit(0)).count() == 0


def test_long_chains_keep_size_estimates_small(spark, capsys):
    # Every turn of the loop joins the labels with themselves, which multiplies an estimate that is kept.
    names = [bytes([i]) for i in random.Random(3).sample(range(256), 12)]
    pairs = spark.createDataFrame([(min(p), max(p)) for p in zip(names, names[1:])], "node binary, leader binary")
    labels = groups(pairs)
    assert {(bytes(r.node), bytes(r.label)) for r in labels.collect()} == {(n, min(names)) for n in names}
    labels.explain("cost")
    estimates = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert estimates and all(re.fullmatch(r"[\d.]+ (B|KiB|MiB)", e) for e in estimates)
