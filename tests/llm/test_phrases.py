"""Phrase mining against a plain count of every word sequence."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from parkpulse.llm.phrases import PhraseCounter, PhraseTrie, mine_phrases
from parkpulse.sources.tables import documents

SCHEMA = "doc_id long, text string, lang string, count long, phrase string, n int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def counts_of(rows):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def plain(rows, least, top):
    found = []
    for lang, f in (counts := counts_of(rows))[0].items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in candidates.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, counts[1][lang], -score))
    return sorted(found)


def mined(df, **kw):
    return sorted(tuple(r) for r in mine_phrases(df, **kw).collect())


def test_phrases_of_odd_rows(spark):
    # Made-up texts over few words, with nulls, empty texts, white space of every kind and letters beyond ASCII.
    rng = random.Random(5)
    words = ["New", "york", "city", "a", "B", "é", "É", "x y", "%$", "\x01", "\x1f", "of", "the"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!? "]) for _ in range(60)),
             rng.choice(["en", "de", None, "und"]), 1, "p", 2) for i in range(300)]
    rows += [(None, None, "en", None, None, None), (1, "", None, None, None, None), (2, "the the " * 30_000, "xx", 1, "", 1),
             rows[0], rows[0]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain([(r[2], r[1]) for r in rows], 5, 40)
    assert mined(df, least=5, top=40) == expected and len(expected) > 100
    assert mined(df.limit(0)) == []


def test_phrases_of_stored_documents(spark, data_dir, odd):
    for docs in (documents(spark, f"{data_dir}/sf0.01"), documents(spark, odd)):
        assert mined(docs) == plain([(r.lang, r.text) for r in docs.collect()], 30, 2000)


def test_runs_of_a_full_trie_add_up():
    # Room for 50 sequences only: the trie is emptied many times, and ids are forgotten on the way.
    rng = random.Random(1)
    texts = [("en", " ".join(rng.choice("abcdefghij") for _ in range(50)) + ". b") for _ in range(80)]
    for lengths in (range(1, 2), range(2, 3), range(3, 5)):
        total, runs = Counter(), 0
        for run in PhraseCounter(lengths, lambda *_: True, most=50, chunk=70).runs((l, t.encode()) for l, t in texts):
            found = run["phrase"].to_pylist()
            assert found == sorted(found)
            runs += 1
            for phrase, n in zip(found, run["count"].to_pylist()):
                total[tuple(phrase.split())] += n
        total.pop((), None)
        assert runs > 20 or lengths[0] == 1  # there are ten single words only
        assert total == Counter({p: n for p, n in counts_of(texts)[0]["en"].items() if len(p) in lengths})


def test_containers_burst():
    rng = np.random.default_rng(0)
    trie, expected = PhraseTrie(burst=20), Counter()
    for _ in range(50):
        keys, counts = np.unique(rng.zipf(1.3, 200).clip(max=1000) << 32 | rng.integers(0, 40, 200), return_counts=True)
        trie.add(keys, counts)
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    assert isinstance(trie.root, list) and trie.size == len(expected)
    found = Counter()
    for keep in (trie.size // 2, 0):
        keys, counts = trie.take(keep)
        assert trie.size <= keep and (np.diff(keys) > 0).all()
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    assert found == expected
