"""Toxicity scores from a bidirectional recurrent network.

A text is read as overlapping windows of words.  Each word is the sum of a word
embedding and the mean embedding of its three-character parts, so that unseen forms
of a word are near it.  Gated recurrent units read a window in both directions,
attention pools their states, and a logistic output gives the window's score; a text
is as toxic as its worst window.  The network is trained in numpy: labels belong to
whole texts, so each step learns from the window that currently scores highest.

Defined results: null and empty texts are read as one window without words, equal
texts get equal scores, and without labels of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, STRIDE = 32, 16  # words
WORD_ROWS, PART_ROWS = 1 << 13, 1 << 12  # hashed embeddings of words and of their parts
EMBEDDING, STATES = 12, 8
NO_WORD = " "
MOST_WORDS = 300_000  # words whose gate inputs a task keeps
WORD = re.compile(r"\w{1,24}")  # longer runs of letters are cut


def to_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class WordTable:
    """Embedding rows of words and of their three-character parts."""

    def __init__(self, words: list[str]):
        marked = [f"<{w}>".encode() for w in words]
        self.word = np.array([crc32(m) % WORD_ROWS for m in marked])
        raw = np.frombuffer(b"".join(marked), np.uint8).astype(np.int64)
        ends = np.cumsum([len(m) for m in marked])
        begins = np.ones(len(raw), bool)  # where a part starts: not at the last two bytes of a word
        begins[ends - 1] = begins[ends - 2] = False
        hashed = (raw[:-2] * 4099 + raw[1:-1]) * 4099 + raw[2:]
        self.parts = (hashed * 40503 >> 8) % PART_ROWS
        self.parts = self.parts[begins[:-2]]
        self.lengths = np.diff(ends, prepend=0) - 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the parts of the words ``ids`` stand in ``parts``, one word after the other."""
        lengths = self.lengths[ids]
        return np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())

    def vectors(self, params: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        parts = params["parts"][self.parts[self.places(ids)]]
        return params["words"][self.word[ids]] + np.add.reduceat(parts, np.cumsum(lengths) - lengths) / lengths[:, None].astype(np.float32)


def to_windows(numbers: list[int] | np.ndarray) -> np.ndarray:
    """Word numbers as overlapping rows of ``WINDOW``; the last is filled up with 0, the number of ``NO_WORD``."""
    rows = max(1, -(-(len(numbers) - WINDOW + STRIDE) // STRIDE))
    padded = np.zeros((rows - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction: ``inputs`` are (step, window, 3 * states), the gates' sums over the words."""
    steps, windows, _ = inputs.shape
    state = np.zeros((windows, STATES), np.float32)
    states = np.empty((steps, windows, STATES), np.float32)
    for t in range(steps):
        carried = state @ recurrent
        gates = sigmoid(inputs[t, :, :2 * STATES] + carried[:, :2 * STATES])
        reset, keep = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(inputs[t, :, 2 * STATES:] + reset * carried[:, 2 * STATES:])
        if trace is not None:
            trace.append((state, reset, keep, new, carried[:, 2 * STATES:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _read_back(grad: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of :func:`_read` for its inputs and its recurrent weights."""
    inputs = np.empty((*grad.shape[:2], 3 * STATES), np.float32)
    weights, carry = np.zeros_like(recurrent), np.zeros_like(grad[0])
    for t in range(len(grad) - 1, -1, -1):
        state, reset, keep, new, carried = trace[t]
        total = grad[t] + carry
        d_new = total * (1 - keep) * (1 - new * new)
        d_keep = total * (state - new) * keep * (1 - keep)
        d_reset = d_new * carried * reset * (1 - reset)
        inputs[t] = np.concatenate([d_reset, d_keep, d_new], axis=1)
        d_carried = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        weights += state.T @ d_carried
        carry = total * keep + d_carried @ recurrent.T
    return inputs, weights


@dataclass
class ToxicityModel:
    params: dict[str, np.ndarray]
    numbers: dict[str, int] = field(default_factory=dict)  # words met so far, with their gate inputs
    gates: np.ndarray = field(default_factory=lambda: np.zeros((1 << 12, 6 * STATES), np.float32))

    def known(self, words: list[str]) -> list[int]:
        """Numbers of words whose gate inputs are at hand, computing the missing ones."""
        if len(self.numbers) > MOST_WORDS:
            self.numbers = {}
        new = [w for w in dict.fromkeys([NO_WORD, *words]) if w not in self.numbers]
        if new:
            first, table = len(self.numbers), WordTable(new)
            while first + len(new) > len(self.gates):
                self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)])
            self.gates[first:first + len(new)] = _gates(self.params, table.vectors(self.params, np.arange(len(new))))
            self.numbers.update(zip(new, range(first, first + len(new))))
        return [self.numbers[w] for w in words]

    def score(self, texts: list[str | None], block: int = 2048) -> np.ndarray:
        """The highest window score of each text."""
        scores = np.zeros(len(texts))
        waiting, owners, held = [], [], 0

        def flush() -> None:
            nonlocal held
            if waiting:
                found = window_scores(self.params, self.gates, np.concatenate(waiting))
                np.maximum.at(scores, np.concatenate(owners), found)
                waiting.clear(), owners.clear()
                held = 0

        for i, text in enumerate(texts):
            words = to_words(text)
            if len(self.numbers) > MOST_WORDS:
                flush()  # numbers are about to be given out anew
            windows = to_windows(self.known(words))
            waiting.append(windows)
            owners.append(np.full(len(windows), i))
            held += len(windows)
            if held >= block:
                flush()
        flush()
        return scores


def _gates(params: dict[str, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of both directions."""
    return np.concatenate([vectors @ params[f"in_{d}"] + params[f"bias_{d}"] for d in "ab"], axis=1)


def window_scores(params: dict[str, np.ndarray], gates: np.ndarray, windows: np.ndarray, block: int = 2048) -> np.ndarray:
    """Score of each window of word numbers, given the words' ``gates``."""
    half, scores = 3 * STATES, np.empty(len(windows), np.float32)
    for at in range(0, len(windows), block):
        steps = np.ascontiguousarray(windows[at:at + block].T)
        inputs = gates[steps]
        states = np.concatenate([_read(inputs[:, :, :half], params["re_a"]),
                                 _read(inputs[::-1, :, half:], params["re_b"])[::-1]], axis=2)
        scores[at:at + block] = sigmoid(_pool(params, states, steps == 0)[0])
    return scores


def _pool(params: dict[str, np.ndarray], states: np.ndarray, absent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logit of each window, with the attention and the pooled states."""
    focus = states @ params["focus"]
    focus = np.where(absent, np.float32(-30), focus)
    attention = np.exp(focus - focus.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    return pooled @ params["out"] + params["out_bias"], attention, pooled


def _gradients(params: dict[str, np.ndarray], table: WordTable, windows: np.ndarray,
               truth: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the log loss over ``windows`` for all parameters."""
    steps, half = windows.T, 3 * STATES
    ids, place = np.unique(steps, return_inverse=True)
    place = place.reshape(steps.shape)
    vectors = table.vectors(params, ids)
    inputs = _gates(params, vectors)[place]
    traces: tuple[list, list] = ([], [])
    states = np.concatenate([_read(inputs[:, :, :half], params["re_a"], traces[0]),
                             _read(inputs[::-1, :, half:], params["re_b"], traces[1])[::-1]], axis=2)
    logit, attention, pooled = _pool(params, states, steps == 0)
    error = ((sigmoid(logit) - truth) / len(truth)).astype(np.float32)
    d_pooled = error[:, None] * params["out"]
    d_attention = np.einsum("tnh,nh->tn", states, d_pooled)
    d_focus = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_pooled + d_focus[:, :, None] * params["focus"]
    back_a, re_a = _read_back(d_states[:, :, :STATES], params["re_a"], traces[0])
    back_b, re_b = _read_back(d_states[::-1, :, STATES:], params["re_b"], traces[1])
    d_gates = np.zeros((len(ids), 2 * half), np.float32)
    np.add.at(d_gates, place, np.concatenate([back_a, back_b[::-1]], axis=2))
    d_vectors = d_gates[:, :half] @ params["in_a"].T + d_gates[:, half:] @ params["in_b"].T
    words, parts = np.zeros_like(params["words"]), np.zeros_like(params["parts"])
    np.add.at(words, table.word[ids], d_vectors)
    lengths = table.lengths[ids]
    np.add.at(parts, table.parts[table.places(ids)], np.repeat(d_vectors / lengths[:, None].astype(np.float32), lengths, axis=0))
    return {"words": words, "parts": parts, "re_a": re_a, "re_b": re_b, "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
            "focus": np.einsum("tn,tnh->h", d_focus, states), "in_a": vectors.T @ d_gates[:, :half],
            "in_b": vectors.T @ d_gates[:, half:], "bias_a": d_gates[:, :half].sum(axis=0), "bias_b": d_gates[:, half:].sum(axis=0)}


def train(texts: list[str], labels: list[int], epochs: int = 5, batch: int = 128, rate: float = 0.015,
          decay: float = 1e-3, seed: int = 3) -> ToxicityModel:
    """Fit the network with Adam; each text gives the gradient of its highest-scoring window."""
    rng = np.random.default_rng(seed)
    params = {"words": rng.normal(0, 0.1, (WORD_ROWS, EMBEDDING)), "parts": rng.normal(0, 0.1, (PART_ROWS, EMBEDDING)),
              "focus": np.zeros(2 * STATES), "out": rng.normal(0, 0.3, 2 * STATES), "out_bias": np.full(1, -1.0)}
    for d in "ab":
        params |= {f"in_{d}": rng.normal(0, 0.4, (EMBEDDING, 3 * STATES)), f"bias_{d}": np.zeros(3 * STATES),
                   f"re_{d}": rng.normal(0, 0.3, (STATES, 3 * STATES))}
    params = {k: v.astype(np.float32) for k, v in params.items()}
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}

    split = [to_words(t) for t in texts]
    numbers = {w: i for i, w in enumerate(dict.fromkeys([NO_WORD, *(w for words in split for w in words)]))}
    table, everything = WordTable(list(numbers)), np.arange(len(numbers))
    windows = [to_windows([numbers[w] for w in words]) for words in split]
    truth = np.array(labels, np.float32)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for block in np.split(order, range(8 * batch, len(order), 8 * batch)):
            # The highest-scoring windows of the next texts, by the network as it is now.
            scores = window_scores(params, _gates(params, table.vectors(params, everything)),
                                   np.concatenate([windows[i] for i in block]))
            ends = np.cumsum([len(windows[i]) for i in block])
            worst = np.stack([windows[i][s.argmax()] for i, s in zip(block, np.split(scores, ends[:-1]))])
            for at in range(0, len(block), batch):
                step += 1
                for k, g in _gradients(params, table, worst[at:at + batch], truth[block[at:at + batch]]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    scaled = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)
                    params[k] -= rate * (scaled + decay * params[k])
    return ToxicityModel(params)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for tests: one in five."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        rows_per_label: int = 2000, sample_chars: int = 3000) -> ToxicityModel | None:
    """Learn from ``labels`` of 0 or 1; None unless there are texts with each.

    The fit uses a sample bounded by its parameters: about ``rows_per_label`` labels of each kind,
    chosen by a hash of the document's id, and of each text at most ``sample_chars`` characters from
    a place given by a hash of the text.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where(
        F.col("_id").isNotNull() & F.col("_label").isin(0, 1))
    sizes = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("_label") == 1, F.lit(rows_per_label / sizes[1])).otherwise(F.lit(rows_per_label / sizes[0]))
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < share * float(1 << 30)).limit(4 * rows_per_label)
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - sample_chars, F.lit(0)) + 1) + 1
    passages = documents.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.substring(F.col(text), start, F.lit(sample_chars)).alias("passage"))
    sample = passages.join(F.broadcast(drawn), "_id").select("_id", "_label", "passage").limit(8 * rows_per_label).collect()
    if len({r._label for r in sample}) < 2:
        return None
    sample.sort()  # the order of arrival must not change the model
    return train([r.passage for r in sample], [r._label for r in sample])


def toxicity_of(text: Column | str, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 for a text column."""
    if model is None:
        return F.lit(0.0)
    # The parameters have a fixed size of about half a megabyte, whatever the corpus.
    shared = SparkSession.active().sparkContext.broadcast(model.params)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = ToxicityModel(shared.value)
        for texts in batches:
            yield pd.Series(net.score(texts.tolist()))

    return score(text)


def score_documents(documents: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score of every document, and whether it is toxic: ``doc_id, held_out, score, predicted``."""
    scored = documents.select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"),
                              toxicity_of(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
