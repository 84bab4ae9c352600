"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field sees a line's own character statistics and
those of its neighbours, and learns how often good and bad lines follow each
other.  Forward-backward gives each line's chance of being good; their mean,
weighted by length, is the document's quality, which a logistic curve turns into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import blocks, id_fold, range_hashes, read_documents, utf8_buffer, word_bounds

#: Most labelled documents that the field is fitted on.
TRAINING_ROWS = 8000
THRESHOLD = 0.7
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\x0b\x0c\r", ".,;:?", "!", "#*$%&|<>", "\"'()[]{}-_/\\=+~^`@")


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line with a word, and the n + 1 line offsets of the texts."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    starts, ends = word_bounds(data, offsets)
    words = np.searchsorted(starts, cuts)
    full = np.flatnonzero(np.diff(words))
    begin, end = cuts[full], cuts[full + 1]
    size = (end - begin).astype(np.float64)
    n_words = np.diff(words)[full]
    columns = [np.log1p(size) / 5, size / n_words / 10]
    for kind in _KINDS:
        table = np.isin(np.arange(256), list(kind.encode()))
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        columns.append((total[end] - total[begin]) / size)
    hashes = range_hashes(data, starts, ends)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1)
    first = words[full]
    columns.append((same[first + n_words] - same[first + 1]) / n_words)
    last = data[ends[first + n_words - 1] - 1] if len(full) else np.zeros(0, np.uint8)
    columns.append(np.isin(last, list(b".?!:\"")).astype(float))
    own = np.array(columns).T
    lines = np.searchsorted(begin, offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = np.unique(lines)
    before[edges[edges < len(own)]] = 0
    after[edges[edges > 0] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, lines


def _steps(lines: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a text, the line at that place and the one behind it, of all texts that go on."""
    sizes = np.diff(lines)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = lines[:-1][order], sizes[order]
    for t in range(int(sizes[0]) - 1 if len(sizes) else 0):
        now = starts[:np.searchsorted(-sizes, -(t + 1), "left")] + t
        yield now, now + 1


def marginals(unary: np.ndarray, lines: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds that a line is good, and the forward and backward odds behind them.

    ``unary`` has each line's own log odds, ``change[a, b]`` the weight of a line
    of kind b after one of kind a (0 bad, 1 good).
    """
    forward, backward = unary.copy(), np.zeros_like(unary)
    steps = list(_steps(lines))
    for now, then in steps:
        a = forward[now]
        forward[then] += np.logaddexp(a + change[1, 1], change[0, 1]) - np.logaddexp(a + change[1, 0], change[0, 0])
    for now, then in reversed(steps):
        b = backward[then] + unary[then]
        backward[now] = np.logaddexp(b + change[1, 1], change[1, 0]) - np.logaddexp(b + change[0, 1], change[0, 0])
    return forward + backward, forward, backward


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class LineModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def share_good(self, features: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of a text's lines to be good (0 without lines)."""
        odds, _, _ = marginals(((features - self.centre) / self.spread) @ self.weights, lines, self.change)
        total = np.concatenate([[0], np.cumsum(chance(odds) * size)])
        length = np.concatenate([[0], np.cumsum(size)])
        return (total[lines[1:]] - total[lines[:-1]]) / np.maximum(length[lines[1:]] - length[lines[:-1]], 1)

    def score(self, features: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return chance(self.curve[0] * self.share_good(features, size, lines) + self.curve[1])


def fit(features: np.ndarray, size: np.ndarray, lines: np.ndarray, good: np.ndarray, rounds: int = 300,
        penalty: float = 1e-3) -> LineModel:
    """Maximise the field's conditional likelihood; every line has the label of its document."""
    if not len(features):
        width = features.shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    spread = features.std(0)
    model = LineModel(np.where(spread > 0, features.mean(0), 0), np.where(spread > 0, spread, 1),
                      np.zeros(features.shape[1]), np.zeros((2, 2)))
    x = (features - model.centre) / model.spread
    truth = np.repeat(good, np.diff(lines)).astype(float)
    inner = np.ones(len(x), bool)
    inner[lines[1:][np.diff(lines) > 0] - 1] = False
    now = np.flatnonzero(inner)
    seen = np.array([[np.sum(1 - truth[now]), 0], [0, np.sum(truth[now])]])
    theta = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, change = theta[:-4], theta[-4:].reshape(2, 2)
        unary = x @ weights
        odds, forward, backward = marginals(unary, lines, change)
        pair = np.zeros((len(now), 2, 2)) + change
        pair[:, 1, :] += forward[now, None]
        pair[:, :, 1] += (unary + backward)[now + 1, None]
        pair = np.exp(pair - pair.max((1, 2), keepdims=True, initial=-1e300))
        expected = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        slope = np.concatenate([x.T @ (truth - chance(odds)), (seen - expected).ravel()]) / max(1, len(x)) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.weights, model.change = theta[:-4], theta[-4:].reshape(2, 2)

    # Newton steps for the curve from share to probability, with a small penalty so that it stays finite.
    share, (a, b) = model.share_good(features, size, lines), (1.0, 0.0)
    z = np.column_stack([share, np.ones(len(share))])
    for _ in range(30):
        p = chance(z @ (a, b))
        h = (z.T * (p * (1 - p))) @ z + 0.1 * np.eye(2)
        a, b = np.array([a, b]) + np.linalg.solve(h, z.T @ (good - p) - 0.1 * np.array([a, b]))
    model.curve = float(a), float(b)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineModel:
    """Fit on at most ``rows`` labelled documents (``quality`` 0 or 1), chosen by a hash of their id."""
    labels = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x, size, lines = line_features(*utf8_buffer(block.column("text")))
            cut = lambda v: pa.array([v[a:b].tobytes() for a, b in zip(lines, lines[1:])], pa.binary())
            yield pa.record_batch([block.column("doc_id"), block.column("quality"), cut(x), cut(size)],
                                  ["doc_id", "quality", "x", "size"])

    found = sorted(map(tuple, sample.mapInArrow(features, "doc_id long, quality int, x binary, size binary").collect()))
    sizes = [np.frombuffer(r[3], np.float64) for r in found]
    lines = np.concatenate([[0], np.cumsum([len(s) for s in sizes])]).astype(np.int64)
    width = 3 * (len(_KINDS) + 4) + 1
    x = np.frombuffer(b"".join(bytes(r[2]) for r in found), np.float64).reshape(-1, width)
    return fit(x, np.concatenate([np.zeros(0), *sizes]), lines, np.array([r[1] for r in found], float))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (chance of good quality) of every row; null and empty texts have no good line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = shared.value.score(*line_features(*utf8_buffer(block.column("text"))))
            yield pa.record_batch([block.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Rows that training leaves out: one fourth, by the checksum of the id."""
    return F.coalesce(id_fold(doc_id, 4) == 2, F.lit(False))


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out fourth."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
