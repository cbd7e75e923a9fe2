"""Language identification with a byte convolutional network.

The network reads fixed-length windows of lower-cased UTF-8 bytes: a byte
embedding, convolution filters of several widths, max pooling over the
window, and a softmax over the languages seen in training.  It is trained in
numpy on a bounded sample of labelled rows and applied to every window of
every text; a text's language is the one with the highest mean probability.

Defined results: a null text, or one without any letter, is ``und`` with
score 0, and so is every text when there is no labelled row to learn from.
Equal texts always get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 128  # bytes in a window
WIDTHS = (2, 3, 4)  # bytes that the filters span
FILTERS = 10  # filters of each width
EMBEDDING = 8
SPAN = max(WIDTHS)


@dataclass(frozen=True)
class LanguageModel:
    """``head`` and ``tail`` hold what each pair of bytes adds to the filters
    as the first and the second half of a four-byte span."""

    languages: tuple[str, ...]
    head: np.ndarray
    tail: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of windows given as rows of bytes."""
        pairs = (windows[:, :-1].astype(np.uint16) << 8) | windows[:, 1:]
        conv = self.head.take(pairs[:, :-2], axis=0)
        conv += self.tail.take(pairs[:, 2:], axis=0)
        while conv.shape[1] > 1:  # maximum over positions, by halves that may overlap
            half = -(-conv.shape[1] // 2)
            conv = np.maximum(conv[:, :half], conv[:, -half:])
        pooled = np.maximum(conv[:, 0] + self.bias, 0)
        logits = pooled @ self.dense + self.dense_bias
        exp = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp / exp.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str], block: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its mean probability for each text."""
        best = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        for i, text in enumerate(texts):
            windows = to_windows(text)
            total = np.zeros(len(self.languages))
            for at in range(0, len(windows), block):
                total += self.probabilities(windows[at:at + block]).sum(axis=0)
            best[i] = total.argmax()
            score[i] = min(1.0, total.max() / len(windows))
        return best, score


def to_windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last filled up with spaces."""
    raw = text.lower().encode("utf-8", "replace")
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> LanguageModel:
    """Fit the network with Adam on labelled texts (each at least a window long or padded)."""
    languages = tuple(sorted(set(labels)))
    index = {name: i for i, name in enumerate(languages)}
    parts = [to_windows(t) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([index[name] for name in labels], [len(p) for p in parts])
    rng = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    # A filter narrower than the span has zero weight on the bytes beyond its width.
    mask = np.zeros((SPAN, 1, n_filters), np.float32)
    for k, width in enumerate(WIDTHS):
        mask[:width, :, k * FILTERS:(k + 1) * FILTERS] = 1
    params = {
        "embed": rng.normal(0, 0.5, (256, EMBEDDING)),
        "conv": rng.normal(0, 0.3, (SPAN, EMBEDDING, n_filters)) * mask,
        "bias": np.zeros(n_filters),
        "dense": rng.normal(0, 0.3, (n_filters, len(languages))),
        "dense_bias": np.zeros(len(languages)),
    }
    params = {k: v.astype(np.float32) for k, v in params.items()}
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            grads = _gradients(params, x[rows], y[rows])
            grads["conv"] *= mask
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                scaled = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)
                params[k] -= rate * scaled
    per_byte = np.einsum("be,kef->kbf", params["embed"], params["conv"])
    head = (per_byte[0][:, None] + per_byte[1][None]).reshape(1 << 16, n_filters)
    tail = (per_byte[2][:, None] + per_byte[3][None]).reshape(1 << 16, n_filters)
    return LanguageModel(languages, head, tail, params["bias"], params["dense"], params["dense_bias"])


def _gradients(params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Cross-entropy gradients; only the winning position of each filter gets any."""
    n, positions = len(x), x.shape[1] - SPAN + 1
    embedded = params["embed"][x]
    conv = sum(embedded[:, k:k + positions] @ params["conv"][k] for k in range(SPAN))
    where = conv.argmax(axis=1)
    pooled = np.take_along_axis(conv, where[:, None], axis=1)[:, 0] + params["bias"]
    active = np.maximum(pooled, 0)
    logits = active @ params["dense"] + params["dense_bias"]
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    error = exp / exp.sum(axis=1, keepdims=True)
    error[np.arange(n), y] -= 1
    error /= n
    back = (error @ params["dense"].T) * (pooled > 0)
    won = x[np.arange(n)[:, None, None], where[:, :, None] + np.arange(SPAN)]  # window, filter, byte
    embed = np.zeros_like(params["embed"])
    np.add.at(embed, won, np.einsum("nf,kef->nfke", back, params["conv"]))
    return {"embed": embed, "conv": np.einsum("nf,nfke->kef", back, params["embed"][won]),
            "bias": back.sum(axis=0), "dense": active.T @ error, "dense_bias": error.sum(axis=0)}


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", rows_per_language: int = 400,
        max_languages: int = 200, sample_chars: int = 600) -> LanguageModel | None:
    """Learn from labelled rows; None when there are none.

    The fit uses a sample bounded by its parameters: about
    ``rows_per_language`` rows of each of the ``max_languages`` most frequent
    languages, chosen by a hash of the text, and of each row a passage of
    ``sample_chars`` characters at a place given by that hash.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = (labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
             .groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "label").limit(max_languages).collect())
    if not sizes:
        return None
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("label") == row.label, F.lit(rows_per_language / row.n)).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1) + 1
    sample = (rows.where(draw < share * float(1 << 30))
              .select("label", F.substring(F.col("text"), start, F.lit(sample_chars)).alias("passage"))
              .limit(2 * rows_per_language * len(sizes)).collect())
    if not sample:
        return None
    sample.sort()  # the order of arrival must not change the model
    return train([r.passage for r in sample], [r.label for r in sample])


def language_of(text: Column | str, model: LanguageModel | None) -> Column:
    """``struct<lang_pred string, score double>`` for a text column."""
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # The model has a fixed size of about 16 MB, whatever the corpus.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for texts in batches:
            known = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            best, score = net.predict([texts.iat[i] for i in known])
            names[known] = np.array(net.languages, object)[best]
            scores[known] = score
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def identify(documents: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Predicted language and score of every document."""
    held_out = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2
    return (documents.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"),
                             language_of(F.col(text), model).alias("_p"))
            .select("doc_id", "held_out", "_p.lang_pred", "_p.score"))


def training_rows(documents: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The three quarters of all documents that models may learn from."""
    return documents.where(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 != 2)


def keep_identified(documents: DataFrame, model: LanguageModel | None, text: str = "text",
                    least_score: float = 0.35) -> DataFrame:
    """The documents whose language the model tells, with all their columns;
    texts without letters and those that no language fits better than by chance go."""
    found = documents.select(F.struct("*").alias("_row"), language_of(F.col(text), model).alias("_p"))
    return found.where((F.col("_p.lang_pred") != UNDETERMINED) & (F.col("_p.score") >= least_score)).select("_row.*")
