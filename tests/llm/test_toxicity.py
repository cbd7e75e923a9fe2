"""The toxicity network: gradients, windows and held-out accuracy."""

import numpy as np
import pytest

from parkpulse.llm import jobs, toxicity
from parkpulse.llm.toxicity import NO_WORD, STATES, STRIDE, WINDOW, WordTable, to_windows, to_words

# Made-up texts for the test; the second kind holds one of two insults.
CLEAN = ["the train left the station on time", "a quiet morning by the lake", "we met the engineers and had lunch"]
TEXTS = [f"{c} {i} " * 8 for i in range(40) for c in CLEAN] + [f"{c} {i} " * 6 + f"you {w} " + c
                                                                for i in range(20) for c in CLEAN for w in ("idiot", "moron")]
LABELS = [0] * 120 + [1] * 120


@pytest.fixture(scope="module")
def model():
    return toxicity.train(TEXTS, LABELS, epochs=6, batch=16)


def plain_score(params, text):
    """The highest window score, word by word and window by window."""
    def sig(x):
        return 1 / (1 + np.exp(-x))

    def read(xs, d):
        h, out = np.zeros(STATES), []
        for x in xs:
            gates, carried = x @ params[f"in_{d}"] + params[f"bias_{d}"], h @ params[f"re_{d}"]
            r, z = sig(gates[:STATES] + carried[:STATES]), sig(gates[STATES:-STATES] + carried[STATES:-STATES])
            h = (1 - z) * np.tanh(gates[-STATES:] + r * carried[-STATES:]) + z * h
            out.append(h)
        return out

    words, best, at = to_words(text), 0.0, 0
    while True:
        window = words[at:at + WINDOW]
        padded = window + [NO_WORD] * (WINDOW - len(window))
        xs = []
        for w in padded:
            t = WordTable([w])
            xs.append(params["words"][t.word[0]] + params["parts"][t.parts].mean(axis=0))
        states = np.hstack([read(xs, "a"), read(xs[::-1], "b")[::-1]])
        focus = states @ params["focus"]
        focus[len(window):] = -30
        weight = np.exp(focus - focus.max())
        best = max(best, sig(weight @ states / weight.sum() @ params["out"] + params["out_bias"][0]))
        at += STRIDE
        if at + WINDOW - STRIDE >= len(words):
            return best


def test_scores_equal_a_plain_network(model):
    texts = [None, "", "!", "idiot", "é漢字 " * 40, " ".join(CLEAN * 5) + " moron", *TEXTS[:3], *TEXTS[-3:], "x" * 90]
    assert np.allclose(model.score(texts), [plain_score(model.params, t) for t in texts], atol=1e-4)
    # Blocks and a full word memory change nothing.
    fresh = toxicity.ToxicityModel(model.params)
    assert np.allclose(fresh.score(texts * 3, block=2), np.tile(model.score(texts), 3), atol=1e-5)


def test_a_full_word_memory_changes_no_score(model, monkeypatch):
    texts = [f"word{i} and {i * 7}th idea " * (i % 9) + ("idiot" if i % 5 == 0 else "") for i in range(60)]
    expected = toxicity.ToxicityModel(model.params).score(texts)
    monkeypatch.setattr(toxicity, "MOST_WORDS", 20)
    assert np.allclose(toxicity.ToxicityModel(model.params).score(texts), expected, atol=1e-5)


def test_gradients_equal_differences(model):
    words = dict.fromkeys([NO_WORD, *to_words(" ".join(TEXTS))])
    numbers, table = {w: i for i, w in enumerate(words)}, WordTable(list(words))
    windows = np.concatenate([to_windows([numbers[w] for w in to_words(TEXTS[i])])[:1] for i in (0, 5, 150, 200)])
    truth = np.array([0, 1, 1, 0], np.float32)
    params = {k: v.astype(np.float64) for k, v in model.params.items()}

    def loss():
        gates = toxicity._gates(params, table.vectors(params, np.arange(len(words))))
        p = toxicity.window_scores(params, gates, windows).astype(np.float64)
        return -np.mean(np.where(truth == 1, np.log(p), np.log(1 - p)))

    grads = toxicity._gradients(params, table, windows, truth)
    rng = np.random.default_rng(0)
    for name, value in params.items():
        flat, grad = value.reshape(-1), np.asarray(grads[name]).reshape(-1)
        for i in {int(np.abs(grad).argmax()), int(rng.integers(len(flat)))}:
            kept, step = flat[i], 1e-2
            flat[i] = kept + step
            up = loss()
            flat[i] = kept - step
            down = loss()
            flat[i] = kept
            assert np.isclose((up - down) / (2 * step), grad[i], rtol=0.05, atol=2e-3), name


def test_windows_hold_every_word():
    for n in (0, 1, STRIDE, WINDOW, WINDOW + 1, WINDOW + STRIDE, WINDOW + STRIDE + 1, 1000):
        windows = to_windows(list(range(1, n + 1)))
        assert set(windows.ravel()) - {0} == set(range(1, n + 1))
        assert len(windows) == 1 or windows[-1].max() > windows[-2].max()


def test_held_out_accuracy(spark, data_dir):
    found = jobs.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) > 0.75 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.02 * len(clean)


def test_odd_tables(spark, odd, model):
    schema = "doc_id long, text string, score double, predicted int, _id int, passage string"
    # Made-up rows: nulls, empty, repeated and very long texts, and columns whose names clash.
    rows = [(1, None, 1.0, 1, 1, "p"), (1, None, 1.0, 1, 1, "p"), (None, "", None, None, None, None),
            (3, "fine weather " * 50_000 + "idiot", 0.1, 0, 3, ""), (4, "fine weather " * 50_000, 0.1, 0, 3, "")]
    df = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r for r in toxicity.score_documents(df, model).collect()}
    assert got[3].predicted == 1 and got[4].predicted == 0 and 0 <= got[1].score <= 1
    assert toxicity.score_documents(df, None).where("score = 0").count() == 5
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 0), (4, 0)], "doc_id long, toxic int")
    assert toxicity.fit(df, labels) is None  # the only text with label 1 is null
    assert toxicity.fit(df.limit(0), labels) is None and toxicity.fit(df, labels.limit(0)) is None
    assert jobs.document_toxicity(spark, odd).where("score is null or predicted is null").count() == 0
