"""Corpus likelihood of documents under a word model that spells unknown words with subword pieces.

Frequent words carry their own, discounted probability.  What the discount frees
goes to a subword model: the pieces of an existing vocabulary span a lattice over
each word, and the forward recursion adds up all segmentations in log space.  The
pieces' scores are re-estimated on the training words by expectation
maximisation; the vocabulary itself is never changed.

Counts cover all training documents.  Texts are kept in blocks of bounded size
as numbers of the block's words.  Each block asks for the scores of its distinct
words, dealt out by word: no task needs the whole word table, and a word costs a
task one entry for each block, however many documents hold it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import (blocks, distinct_ranges, gather_runs, id_fold, lower_ascii, range_hashes,
                                read_documents, shuffle_partitions, utf8_buffer, word_bounds)
from courtside.session import fresh_folder

ROUNDS = 3
#: The subword model's share for ending the document instead of spelling a word.
END_SHARE = 0.01
_BLOCKS = ("block long, part int, trained binary, lengths binary, words binary, ends long, "
           "sizes binary, tokens binary")
_INDEX = ("part int, trained binary, lengths binary, words binary, blocks binary, asked binary, places binary, "
          "tokens long, types long, once long, twice long")


@dataclass
class PieceModel:
    """Pieces by hash with their log probabilities, and the chance that a word ends behind a piece."""

    hashes: np.ndarray
    log_p: np.ndarray
    stop: float
    #: Lengths in bytes that occur among the pieces.
    lengths: tuple[int, ...]

    @classmethod
    def from_pieces(cls, pieces: list[bytes]) -> PieceModel:
        """Pieces in falling order of use start with Zipf's law; single bytes are always pieces."""
        pieces = list(dict.fromkeys([p for p in pieces if p] + [bytes([b]) for b in range(256)]))
        ends = np.cumsum([len(p) for p in pieces])
        hashes = range_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - [len(p) for p in pieces], ends)
        weight = 1 / (np.arange(len(pieces)) + 3.0)
        order = np.argsort(hashes)
        return cls(hashes[order], np.log(weight / weight.sum())[order], 0.3, tuple(sorted({len(p) for p in pieces})))

    def arcs(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End byte, length and number of every piece that lies in one word."""
        room = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1  # bytes of the word up to here
        likely = np.zeros(1 << 20, bool)  # most ranges are no piece, which their last bits tell
        likely[self.hashes & np.uint64(len(likely) - 1)] = True
        found = []
        for length in self.lengths:
            ends = np.flatnonzero(room >= length) + 1
            hashes = range_hashes(data, ends - length, ends)
            maybe = likely[hashes & np.uint64(len(likely) - 1)]
            ends, hashes = ends[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[at] == hashes
            found.append((ends[same], np.full(int(same.sum()), length), at[same]))
        ends, lengths, pieces = map(np.concatenate, zip(*found))
        return ends, lengths, pieces

    def spell(self, data: np.ndarray, sizes: np.ndarray, expect: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of every word over all segmentations, and on request the expected use of each piece."""
        begins = np.cumsum(sizes) - sizes
        ends, lengths, pieces = self.arcs(data, sizes)
        word = np.repeat(np.arange(len(sizes)), sizes)[ends - 1]
        level = ends - begins[word]  # bytes of the word up to the arc's end
        order = np.lexsort((ends, level))
        level, lengths, pieces = level[order], lengths[order], pieces[order]
        target = (ends + word)[order]  # each word has one place more than bytes
        source = target - lengths
        score = self.log_p[pieces] + np.where(level > lengths, np.log1p(-self.stop), 0)
        heads = np.flatnonzero(np.diff(target, prepend=-1))  # the first arc into each place
        into = np.diff(heads, append=len(target))
        steps = np.arange(1, int(sizes.max(initial=0)) + 2)
        arc_cuts, head_cuts = np.searchsorted(level, steps).tolist(), np.searchsorted(level[heads], steps).tolist()
        forward = np.zeros(len(data) + len(sizes))
        for a, b, c, d in zip(arc_cuts, arc_cuts[1:], head_cuts, head_cuts[1:]):
            paths, first = forward[source[a:b]] + score[a:b], heads[c:d] - a
            best = np.maximum.reduceat(paths, first)
            forward[target[heads[c:d]]] = best + np.log(np.add.reduceat(np.exp(paths - np.repeat(best, into[c:d])), first))
        last = begins + sizes + np.arange(len(sizes))
        total = forward[last] + np.log(self.stop)
        if not expect:
            return total, None
        share = np.exp(forward[source] + score - forward[target])  # of the paths to an arc's end, those by this arc
        passed = np.zeros(len(forward))
        passed[last] = 1
        for a, b in zip(arc_cuts[-2::-1], arc_cuts[:0:-1]):
            share[a:b] *= passed[target[a:b]]
            passed[source[a:b]] += share[a:b]  # arcs that end at one level all start at different places
        return total, np.bincount(pieces, share, len(self.hashes))


def vocabulary_pieces(path: str) -> list[bytes]:
    """Pieces of a sentencepiece model file in their order, lower case only, without word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).replace("\u2581", "") for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p.encode() for p in pieces if p == p.lower()]


def _write_blocks(docs: DataFrame, path: str) -> None:
    """One pass over the texts: a row for each block's documents, and one for its words of each partition."""
    partitions = shuffle_partitions(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(block.column("text"))
            data = lower_ascii(data)
            starts, ends = word_bounds(data, offsets)
            hashes, first, place = distinct_ranges(data, starts, ends)
            row = np.searchsorted(offsets, starts, "right") - 1
            trains = block.column("trains").to_numpy(zero_copy_only=False)
            trained = np.bincount(place, trains[row], len(hashes)).astype("<u8")
            part = (hashes % np.uint64(partitions)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            number = np.empty(len(order), "<u2" if len(order) <= 1 << 16 else "<u4")  # by partition, then by hash
            number[order] = np.arange(len(order))
            cuts = np.searchsorted(part[order], np.arange(partitions + 1))
            key = block.column("key")[0].as_py()
            out = [{"block": key, "ends": int(trains.sum()), "doc_ids": block.column("doc_id").to_pylist(),
                    "sizes": np.bincount(row, minlength=block.num_rows).astype("<u4").tobytes(),
                    "tokens": number[place].tobytes()}]
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[p]:cuts[p + 1]]
                lengths = (ends - starts)[first[own]]
                out.append({"block": key, "part": p, "trained": trained[own].tobytes(),
                            "lengths": lengths.astype("<u4").tobytes(),
                            "words": gather_runs(data, starts[first[own]], lengths).tobytes()})
            ids = pa.field("doc_ids", pa.list_(block.schema.field("doc_id").type))
            yield pa.RecordBatch.from_pylist(out, _arrow_schema(_BLOCKS).append(ids))

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(cut, f"{_BLOCKS}, doc_ids array<{kind}>").write.parquet(path)


def _write_index(cut: DataFrame, path: str) -> None:
    """The distinct words of all blocks with their counts, and which of them each block asks for; a row per partition."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
        data, lengths = joined("words", np.uint8), joined("lengths", "<u4").astype(np.int64)
        ends = np.cumsum(lengths)
        hashes, first, place = distinct_ranges(data, ends - lengths, ends)
        trained = np.bincount(place, joined("trained", "<u8").astype(float), len(hashes)).astype("<u8")
        yield pa.RecordBatch.from_pylist([{
            "part": rows[0]["part"], "trained": trained.tobytes(), "lengths": lengths[first].astype("<u4").tobytes(),
            "words": gather_runs(data, (ends - lengths)[first], lengths[first]).tobytes(),
            "blocks": np.array([r["block"] for r in rows], "<i8").tobytes(),
            "asked": np.array([len(r["lengths"]) // 4 for r in rows], "<u4").tobytes(),
            "places": place.astype("<u4").tobytes(), "tokens": int(trained.sum()), "types": int((trained > 0).sum()),
            "once": int((trained == 1).sum()), "twice": int((trained == 2).sum())}], _arrow_schema(_INDEX))

    (cut.where("part is not null").select("block", "part", "trained", "lengths", "words")
     .repartitionById(shuffle_partitions(cut.sparkSession), F.col("part")).mapInArrow(merge, _INDEX).write.parquet(path))


def _arrow_schema(fields: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def fit_pieces(index: DataFrame, model: PieceModel, rounds: int = ROUNDS) -> PieceModel:
    """Re-estimate the pieces' scores on every different word of the training texts."""
    context = index.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(model)

        def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, words = np.zeros(len(shared.value.hashes)), 0
            for batch in batches:
                for row in batch.to_pylist():
                    sizes = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                    seen = np.frombuffer(row["trained"], "<u8") > 0
                    data = gather_runs(np.frombuffer(row["words"], np.uint8), (np.cumsum(sizes) - sizes)[seen], sizes[seen])
                    total += shared.value.spell(data, sizes[seen], True)[1]
                    words += int(seen.sum())
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(total[at], float(words)))], ["piece", "n"])

        used = index.select("lengths", "trained", "words").mapInArrow(use, "piece long, n double")
        found = dict(used.groupBy("piece").agg(F.sum("n")).collect())  # at most one row for each piece
        words = found.pop(-1, 0.0)
        counts = np.full(len(model.hashes), 0.01)
        counts[list(map(int, found))] += list(found.values())
        stop = min(0.99, max(0.01, words / max(1.0, sum(found.values())))) if words else model.stop
        model = PieceModel(model.hashes, np.log(counts / counts.sum()), stop, model.lengths)
    return model


def score_documents(docs: DataFrame, trains: Column, pieces: list[bytes]) -> DataFrame:
    """Score every row under a model of the rows for which ``trains`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one word model) and
    ``score``, both log10 probabilities of the whole text.  Null and empty texts
    are just an end.  Repeated rows are scored, and counted, each time.
    """
    spark = docs.sparkSession
    root = fresh_folder(spark, "language-model")
    _write_blocks(docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trains"), "text",
                              F.monotonically_increasing_id().alias("key")), f"{root}/blocks")
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = spark.read.schema(f"{_BLOCKS}, doc_ids array<{kind}>").parquet(f"{root}/blocks")
    _write_index(cut, f"{root}/index")
    index = spark.read.schema(_INDEX).parquet(f"{root}/index")
    sums = index.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "once", "twice")]).first()
    tokens, types, once, twice = map(int, sums)
    ends = int(cut.agg(F.coalesce(F.sum("ends"), F.lit(0))).first()[0])
    tokens, types = tokens + ends, types + (ends > 0)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    free = discount * types + 1
    shared = spark.sparkContext.broadcast(fit_pieces(index, PieceModel.from_pieces(pieces)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = np.frombuffer(row["trained"], "<u8").astype(float)
                spelt, _ = shared.value.spell(np.frombuffer(row["words"], np.uint8),
                                              np.frombuffer(row["lengths"], "<u4").astype(np.int64))
                with np.errstate(divide="ignore"):
                    own = np.log(np.maximum(count - discount, 0))
                count, model = count.astype("<u8"), np.logaddexp(own, np.log(free * (1 - END_SHARE)) + spelt) / np.log(10)
                asked = np.split(np.frombuffer(row["places"], "<u4"), np.cumsum(np.frombuffer(row["asked"], "<u4"))[:-1])
                yield pa.RecordBatch.from_pylist([
                    {"block": b, "part": row["part"], "count": count[places].tobytes(), "model": model[places].tobytes()}
                    for b, places in zip(np.frombuffer(row["blocks"], "<i8").tolist(), asked)],
                    _arrow_schema("block long, part int, count binary, model binary"))

    def add_up(texts: pa.Table, scores: pa.Table) -> pa.Table:
        scores = scores.sort_by("part")
        count, model = (np.frombuffer(b"".join(scores[c].to_pylist()), kind) for c, kind in (("count", "<u8"), ("model", float)))
        sizes = np.frombuffer(texts["sizes"][0].as_py(), "<u4")
        tokens = np.frombuffer(texts["tokens"][0].as_py(), "<u2" if len(count) <= 1 << 16 else "<u4")
        row = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(row, v[tokens], len(sizes)) for v in (np.log10(count + 1.0), model, count > 0)]
        return pa.table([texts["doc_ids"].combine_chunks().flatten(), *map(pa.array, sums), pa.array(sizes.astype(float))],
                        ["doc_id", "base", "model", "known", "words"])

    scores = (index.select("part", "trained", "words", "lengths", "blocks", "asked", "places")
              .mapInArrow(answer, "block long, part int, count binary, model binary"))
    totals = (cut.where("part is null").select("block", "doc_ids", "sizes", "tokens").groupBy("block")
              .cogroup(scores.groupBy("block"))
              .applyInArrow(add_up, f"doc_id {kind}, base double, model double, known double, words double"))
    n = F.col("words") + 1
    base_end = float(np.log10(ends + 1))
    model_end = float(np.log10(max(ends - discount, 0) + free * END_SHARE))
    return totals.select(
        "doc_id", n.cast("long").alias("n_tokens"), (F.col("known") + (1 if ends else 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + base_end - n * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("model") + model_end - n * float(np.log10(tokens + 1))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Rows that training leaves out: one seventh, by the checksum of the id."""
    return F.coalesce(id_fold(doc_id, 7) == 2, F.lit(False))


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood of every document under a model of the others."""
    pieces = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = score_documents(read_documents(spark, folder), ~held_out(F.col("doc_id")), pieces)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
