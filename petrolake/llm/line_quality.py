"""Document quality from lines labelled by a linear-chain conditional random field.

Every line is described by the shape of its characters and words, and by those
of its neighbours. The field labels the lines of a document together, so a
line's label also depends on the labels around it. A document's quality is the
mean probability of its lines being good, weighted by their length.

Only documents carry labels. Lines of good documents count as good; lines of
bad documents start as bad, and those that look like good ones are relabelled
before the field is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.llm.batches import parts, slices
from petrolake.llm.shingles import distinct, hash_words
from petrolake.session import materialize

# Labelled documents that the model is fitted on, and the bytes of text that they
# may hold together. All documents are scored.
FIT_DOCUMENTS = 4_000
FIT_BYTES = 32 * 1024 * 1024
BYTES_AT_ONCE = 512 * 1024


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of each text."""
    encoded = [(t.as_py() or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(breaks, text_ends - 1, side="right"), prepend=0)
    length = breaks - starts

    def total(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int32), starts)

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, wide = (data >= 48) & (data <= 57), data >= 128
    space, stop = (data == 32) | ((data >= 9) & (data <= 13)), (data == 44) | (data == 46)
    symbol = ~(upper | lower | digit | wide | space | stop)

    begin, end, hashes = hash_words(data)
    line = np.searchsorted(breaks, begin)
    words = np.bincount(line, minlength=len(breaks))
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])])[: len(hashes)]
    _, of_line, _ = distinct(hashes, line)
    size, n = np.maximum(length, 1), np.maximum(words, 1)
    own = np.column_stack(
        [
            np.log1p(length) / 5,
            total(upper) / np.maximum(total(upper | lower), 1),
            total(symbol) / size,
            total(digit) / size,
            total(stop) / n,
            np.bincount(line, end - begin, len(breaks)) / n / 10,
            np.bincount(line, again, len(breaks)) / n,
            1 - np.bincount(of_line, minlength=len(breaks)) / n,
            np.bincount(line, symbol[end - 1], len(breaks)) / n,
            words == 0,
        ]
    )
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    # At the ends of a text the line itself stands in for the missing neighbour.
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    return np.column_stack([own, before, after, np.ones(len(own))]), length, counts


@dataclass
class LineField:
    """Weights of the line features, scores of (label, next label) pairs, and the final scale."""

    weights: np.ndarray
    steps: np.ndarray
    scale: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def marginals(emissions: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every line being good, and expected counts of label pairs.

    ``emissions`` holds the score of "good" against "bad" for all lines of all
    texts in order. Forward and backward sums advance one line per step, for
    all texts that are long enough at once.
    """
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    first, longest = first[order], -np.sort(-counts)
    score = np.column_stack([np.zeros(len(emissions)), emissions])
    forward, backward = score.copy(), np.zeros_like(score)
    active = [int(np.searchsorted(-longest, -t, side="left")) for t in range(int(longest[0]) if len(longest) else 0)]
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        forward[at] += _log_sum(forward[at - 1][:, :, None] + steps, 1)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        backward[at - 1] = _log_sum(steps + (score[at] + backward[at])[:, None, :], 2)
    joint = forward + backward
    whole = _log_sum(joint, 1)
    inner = np.ones(len(emissions), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] + steps + (score[at] + backward[at])[:, None, :] - whole[at][:, None, None]
    return np.exp(joint[:, 1] - whole), np.exp(pairs).sum(axis=0)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def _document_score(good: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weight = np.maximum(length, 1)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def fit_field(texts: list[str], labels: np.ndarray, turns: int = 200) -> LineField:
    """Fit the field on whole documents with labels 0 (bad) and 1 (good)."""
    described = [line_features(part) for part in parts(pa.array(texts, pa.string()), BYTES_AT_ONCE)]
    x, length, counts = (np.concatenate(column) for column in zip(*described))
    document = np.repeat(np.arange(len(counts)), counts)
    truth = labels[document].astype(float)
    w = _logistic(x, truth)
    for _ in range(3):
        looks_good = x @ w
        worst = np.full(len(counts), np.inf)
        np.minimum.at(worst, document, looks_good)
        # A bad document keeps at least its worst line as bad.
        truth = ((labels[document] == 1) | ((looks_good > 0) & (looks_good > worst[document]))).astype(float)
        w = _logistic(x, truth)
    inner = np.concatenate([[False], document[1:] == document[:-1]])
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    steps = np.zeros((2, 2))
    # Gradient ascent with momentum on the conditional likelihood of the line labels.
    memory = [np.zeros_like(w), np.zeros_like(steps)]
    for _ in range(turns):
        good, expected = marginals(x @ w, counts, steps)
        slopes = (x.T @ (truth - good) - w) / len(x), (seen - expected - steps) / len(x)
        memory = [0.9 * m + s for m, s in zip(memory, slopes)]
        w, steps = w + 0.3 * memory[0], steps + 0.3 * memory[1]
    score = _document_score(marginals(x @ w, counts, steps)[0], length, counts)
    scale = _logistic(np.column_stack([score, np.ones(len(score))]), labels.astype(float), 0.01)
    return LineField(w, steps, scale)


def score_texts(texts: pa.Array, field: LineField) -> np.ndarray:
    """Quality of every text, between 0 and 1."""
    x, length, counts = line_features(texts)
    score = _document_score(marginals(x @ field.weights, counts, field.steps)[0], length, counts)
    return 1 / (1 + np.exp(-(field.scale[0] * score + field.scale[1])))


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> LineField:
    """Fit the field on labelled documents; ``labels`` has the ids and labels 0 and 1.

    The sample is chosen by id before any text is read: the ``FIT_DOCUMENTS``
    labels with the smallest hashes, then, in that order, as many of their
    documents as hold ``FIT_BYTES``. Without documents of both labels, all
    texts get one score, the share of good ones.
    """
    order = F.xxhash64(id_col)
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = known.select(id_col, F.col(label_col).alias("label")).orderBy(order, id_col, "label").limit(FIT_DOCUMENTS)
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)
    # At most FIT_DOCUMENTS rows, unless ids repeat.
    texts = materialize(texts.select(order.alias("order"), "text", "label", F.octet_length("text").alias("size")), "labelled")
    before = F.sum("size").over(Window.orderBy("order", "label", "text"))
    rows = texts.withColumn("before", before).filter(F.col("before") <= FIT_BYTES).orderBy("before").select("text", "label").toPandas()
    truth = rows["label"].to_numpy(dtype=int)
    if len(set(truth.tolist())) < 2:
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        width = line_features(pa.array([""]))[0].shape[1]
        return LineField(np.zeros(width), np.zeros((2, 2)), np.array([0, np.log(share / (1 - share))]))
    return fit_field(rows["text"].tolist(), truth)


def score_documents(docs: DataFrame, id_col: str, text_col: str, field: LineField) -> DataFrame:
    """(id, score) of every whole text.

    NULL and empty texts are scored as one empty line; repeated rows get equal
    scores; an empty table gives an empty result.
    """
    field = docs.sparkSession.sparkContext.broadcast(field)
    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, BYTES_AT_ONCE):
            scores = pa.array(score_texts(batch.column(text_col), field.value))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), scores], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, schema)
