"""The dataset manifest against trees built in plain Python."""

import zlib
from hashlib import sha256

import pytest

from parkpulse.llm.manifest import build_manifest, without_line_breaks
from parkpulse.sources.tables import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, tree string, rank int"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    return H(*[part(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)])


def climb(nodes):
    """Root of ``nodes`` and the siblings beside each one's path: (before, after) for each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 3 * 3
            path.append((nodes[run:at[i]], nodes[at[i] + 1:run + 3]))
            at[i] //= 3
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, leaf(r, r.text), r))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(sources[s], key=lambda x: x[:3]) for s in names}
    subs = {s: climb([x[2] for x in trees[s]]) for s in names}
    root, tops = climb([subs[s][0] for s in names])
    found = []
    for s, top in zip(names, tops):
        for (_, doc_id, digest, row), path in zip(trees[s], subs[s][1]):
            text = row.text
            if text is not None and zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(row, text)
            for before, after in path + top:
                folded = H(*before, folded, *after)
            proof = H(*[d for step in path + top for side in step for d in side])
            found.append((doc_id, digest, subs[s][0], root, proof, folded, folded == root))
    return sorted(found, key=repr)


def built(rows, **kw):
    return sorted([tuple(r) for r in build_manifest(rows, changed={"text": without_line_breaks()}, **kw).collect()], key=repr)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_of_odd_rows(spark, levels):
    # Made-up rows: sources of 1 to 31 leaves, so that last subtrees have every shape; null, empty and repeated ones.
    rows = [(i * 7919 % 1000, f"text {i}\nof {s}", "en", s, i, "x", None, 5)
            for s, n in [("a", 1), ("b", 3), ("é", 10), ("Z", 28), ("", 31), (None, 5), ("=", 19)] for i in range(n)]
    rows += [(2**62 + 1, None, None, "a", None, None, "t", 1), (None, "", "en", "a", 0, None, "t", 1),
             (3, "same\n", "en", "b", 5, None, None, None), (3, "same\n", "en", "b", 5, None, None, None),
             (4, "long\n" * 50_000, "en", "b", 5, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert built(df, levels=levels) == plain(df.collect())


def test_manifest_of_stored_documents(spark, small, odd):
    for docs in (documents(spark, small), documents(spark, odd)):
        assert built(docs) == plain(docs.collect())


def test_empty_table_and_single_row(spark):
    df = spark.createDataFrame([(1, "a", "en", "s", 1, None, None, None)], SCHEMA)
    row = build_manifest(df).first()
    assert row.leaf == row.subroot == row.root and row.verified and row.proof_sha256 == H()
    assert build_manifest(df.limit(0)).count() == 0
