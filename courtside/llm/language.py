"""Language identification with a sparse linear model on character n-grams.

Features are TF-IDF weights of hashed 1- to 3-grams of the lower-cased text.  A
multinomial logistic regression is trained with follow-the-regularised-leader,
whose L1 penalty keeps the weights sparse and whose L2 penalty keeps them small.
A temperature fitted on rows set aside makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.text import blocks, id_fold

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
#: Most labelled rows of one language that the weights are fitted on; counts always cover all rows.
ROWS_PER_LANGUAGE = 1500
#: TF-IDF weights are shares of a text's n-grams; this brings them to a size that suits the penalties.
SCALE = 100.0
UNKNOWN = "und"
SHARES = 64
_PARTS = 64


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts' n-grams, text by text, and the n + 1 offsets of the texts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    ends = np.cumsum(sizes)
    counts = sum(np.maximum(sizes - n + 1, 0) for n in ORDERS)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(offsets[-1]), np.uint16)
    room = np.repeat(ends, sizes) - np.arange(len(codes))  # code points from here to the text's end
    at = offsets[:-1].copy()
    rolled = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        rolled[:len(codes) - n + 1] = (rolled[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        if n in ORDERS:
            own = np.maximum(sizes - n + 1, 0)
            inside = (rolled ^ (rolled >> np.uint32(15)))[room >= n] >> np.uint32(8)
            place = np.repeat(at - (np.cumsum(own) - own), own) + np.arange(len(inside))
            out[place] = inside.astype(np.uint16)
            at += own
        # A window that leaves its text is masked above; its value only feeds longer windows, which leave it too.
    return out, offsets


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows of ``docs``, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + _PARTS, np.int64)
        seen = np.zeros(FEATURES, bool)
        for block in blocks(batches):
            features, offsets = ngrams(block.column("text").fill_null("").to_pylist())
            for a, b in zip(offsets, offsets[1:]):
                seen[features[a:b]] = True
                found[:FEATURES] += seen
                seen[:] = False
            found[FEATURES] += block.num_rows
        yield _pieces(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(raw, np.int64)
        yield pa.record_batch([pa.array(totals.keys(), pa.int32()),
                               pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).repartitionById(_PARTS, F.col("part")).mapInArrow(add, schema)
    whole = np.zeros((_PARTS, FEATURES // _PARTS + 1), np.int64)
    for part, raw in sums.collect():  # always 64 rows
        whole[part] = np.frombuffer(raw, np.int64)
    whole = whole.reshape(-1)
    return whole[:FEATURES], int(whole[FEATURES])


def _pieces(counts: np.ndarray) -> pa.RecordBatch:
    rows = counts.reshape(_PARTS, -1)
    return pa.record_batch([pa.array(range(_PARTS), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                           ["part", "counts"])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per feature, a column per language
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of every text; ``und`` with 0 for null and for texts without a letter."""
        features, offsets = ngrams([t or "" for t in texts])
        sizes = np.diff(offsets)
        some = sizes > 0
        scores = np.zeros((len(texts), len(self.languages)))
        weighted = (self.weights * self.idf[:, None] * SCALE).astype(np.float32)
        for k in range(len(self.languages) if some.any() else 0):
            scores[some, k] = np.add.reduceat(weighted[:, k][features], offsets[:-1][some], dtype=np.float64) / sizes[some]
        chances = softmax(scores / self.temperature)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool) & bool(self.languages)
        best = chances.argmax(1) if self.languages else np.zeros(len(texts), int)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, chances.max(1, initial=0), 0.0))


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(1, keepdims=True, initial=-1e300))
    return grown / np.maximum(grown.sum(1, keepdims=True), 1e-300)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
                      alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights of a multinomial logistic regression on sparse rows (features, values)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(zs, ns):
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            error = softmax((values @ w)[None])[0]
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            grown = ns + gradient**2
            z[at] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[at] = grown
    return weights(z, n)


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``; rows without a text or a language are left out.

    Document frequencies cover every labelled row.  The weights are fitted on at
    most ``rows_per_language`` rows of each language, chosen by a hash of their id.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    frequency, total = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    chance = F.xxhash64("doc_id")
    chosen = docs.select("doc_id", "lang").filter("doc_id is not null").withColumn("share", F.pmod(chance, F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):  # a language is cut down in shares first, as one may fill the corpus
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(chance, "doc_id"))
        chosen = chosen.withColumn("place", place).filter(F.col("place") <= rows_per_language).drop("place")
    chosen = chosen.select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            features, offsets = ngrams(block.column("text").to_pylist())
            at, counts = [], []
            for a, b in zip(offsets, offsets[1:]):
                own, times = np.unique(features[a:b], return_counts=True)
                at.append(own.tobytes())
                counts.append(times.astype(np.min_scalar_type(times.max(initial=0))).tobytes())  # mostly one byte each
            yield pa.record_batch([block.column("doc_id"), block.column("lang"), pa.array(at, pa.binary()), pa.array(counts, pa.binary())],
                                  ["doc_id", "lang", "at", "counts"])

    # Only counts come to the driver: at most FEATURES of them for a text, however long it is.
    sample = sorted(docs.join(F.broadcast(chosen), "doc_id", "left_semi")
                    .mapInArrow(count, "doc_id long, lang string, at binary, counts binary").collect())
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)
    labels = np.array([languages.index(r.lang) for r in sample], int)
    rows = []
    for r in sample:
        at = np.frombuffer(r["at"], np.uint16).astype(np.int64)
        counts = np.frombuffer(r["counts"], f"u{len(r['counts']) // max(1, len(at)) or 1}").astype(np.int64)
        rows.append((at, SCALE * counts / max(1, counts.sum()) * idf[at]))
    aside = np.arange(len(rows)) % 5 == 0
    fit = np.flatnonzero(~aside) if (~aside).any() else np.arange(len(rows))
    weights = follow_the_leader([rows[i] for i in fit], labels[fit], len(languages))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(aside)]).reshape(-1, len(languages))
    truth = labels[aside]
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss) if len(truth) else 1.0
    return LanguageModel(languages, idf, weights, float(temperature))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            languages, scores = shared.value.predict(block.column("text").to_pylist())
            yield pa.record_batch([block.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Rows that training leaves out: one fifth, by the checksum of the id."""
    return F.coalesce(id_fold(doc_id, 5) == 0, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
