"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

The domain of shingle hashes is divided into parts.  Two similar sets differ in
few shingles, so they differ in few parts and agree on at least one other part
completely.  A document's signatures are therefore the contents of its parts, one
subset of the parts at a time, with the number of parts set by its size band; a
document also signs for the next larger band if a similar one may lie there.  Of
all filled parts it signs the fullest, one more than may differ: they tell most,
and the fullest part that two similar sets share is always among them.

Sets that share a signature are candidates, unless small sketches prove that
they differ too much.  Each document is compared with one candidate first, the
smallest id; only candidates that are still in different components afterwards
are compared too.  No step emits all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.text import (blocks, mix, range_hashes, read_documents, shuffle_partitions, texts_of,
                                utf8_buffer, word_bounds)
from courtside.session import fresh_folder

WORDS = 5
#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Documents of a group that one task compares with each other.
TILE = 2048
#: Signatures that a task gathers before it deals them out to the partitions.
HELD_SIGNATURES = 1 << 17
#: Bins of a shingle set's histogram.
_BINS = 1024
_WORD_PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes in rising order, and the n + 1 offsets of the texts.

    A text with fewer than five words has one shingle of all of them; a text
    without words has none.
    """
    starts, ends = word_bounds(data, offsets)
    words = range_hashes(data, starts, ends, lower=True)
    cuts = np.searchsorted(starts, offsets)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    rolled = sum(padded[i:i + len(words)] * _WORD_PLACES[i] for i in range(WORDS))
    rolled = mix(rolled + np.uint64(WORDS))
    sets = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(rolled[a:b - WORDS + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * _WORD_PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)])


def _band(sizes: np.ndarray) -> np.ndarray:
    """Size band: band i holds the sizes up to ``_tops()[i]``; similar sizes lie in the same or in neighbouring bands."""
    return np.searchsorted(_tops(), sizes)


@lru_cache(1)
def _tops() -> np.ndarray:
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(2 * tops[-1])
    return np.array(tops)


def _most_differences(size: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Most shingles in which a set of ``size`` can differ from a similar one of at most ``top``."""
    other = np.minimum(top, size * 100 // SIMILARITY)
    return (size + other) * (100 - SIMILARITY) // (100 + SIMILARITY)


@lru_cache(None)
def _parts(band: int) -> int:
    """Parts for a band: the fewest that leave nearly every set more filled parts than it may have differences."""
    top = int(_tops()[band])
    sizes = np.array([top, max(1, top * SIMILARITY // 200)])  # the smallest come from the band below
    for n in np.unique(np.ceil(top * np.geomspace(0.3, 4, 60))):
        empty, two = (1 - 1 / n) ** sizes, np.maximum(1 - 2 / n, 0) ** sizes
        spread = np.sqrt(np.maximum(n * (n - 1) * two + n * empty - (n * empty) ** 2, 0))
        if (n * (1 - empty) - 4 * spread > _most_differences(sizes, np.array(top))).all():
            break
    return int(n)


def signatures(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets and the place of the set that each belongs to.

    Sets with more filled parts than possible differences share a filled part
    with every similar set.  All sets rank their parts alike, by shingles, then
    hash, then number: before the first shared part come only parts that
    differ, so one part more than the possible differences is enough.  The few
    other sets sign all parts and each of their shingles, so that two of them
    meet as well.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread, found, owners = mix(values), [], []
    for step in (0, 1):
        band = _band(sizes) + step
        parts = np.array([_parts(b) for b in range(int(band.max(initial=0)) + 1)], np.uint64)[band]
        part = ((values >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
        first = np.ones(len(values), bool)
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(first)
        fullness = np.minimum(np.diff(np.append(at, len(values))), 255).astype(np.uint64)
        sums = np.add.reduceat(spread, at) if len(at) else spread
        signs = (sizes * 100 // SIMILARITY > _tops()[band - 1]) | (step == 0)
        at, fullness, sums = (x[signs[owner[at]]] for x in (at, fullness, sums))
        salt = band.astype(np.uint64) << np.uint64(40)
        whose, marks = owner[at], mix(sums + mix(part[at] + salt[owner[at]]))
        filled = np.bincount(whose, minlength=len(sizes))
        most = _most_differences(sizes, _tops()[band])
        rank = np.lexsort(((np.uint64(255) - fullness) << np.uint64(32) | marks >> np.uint64(32), whose))
        place = np.arange(len(at)) - (np.cumsum(filled) - filled)[whose]
        chosen = rank[place <= most[whose]]
        found.append(marks[chosen])
        owners.append(whose[chosen])
        thin = (signs & (filled <= most))[owner]
        found.append(mix(spread[thin] ^ (salt[owner[thin]] + np.uint64(1))))
        owners.append(owner[thin])
    return np.concatenate([values[:0], *found]), np.concatenate([owner[:0], *owners])


def _candidates(docs: DataFrame, path: str) -> None:
    """Sign all documents and store what their signatures tell, in one table per ``kind``.

    ``doc``: id, number of shingles, and the histogram (``fine``) with the parities
    of its bins (``data``) of each row; ``same``: documents with equal sets;
    ``pair``: a document and the smallest id that shares a signature; ``group``:
    the members where three or more do.
    """
    partitions = shuffle_partitions(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}  # equal sets of a task sign once
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks(batches, 1 << 20):
            ids = block.column("doc_id").to_pylist()
            values, offsets = shingle_sets(*utf8_buffer(block.column("text")))
            sizes = np.diff(offsets)
            place = np.repeat(np.arange(len(ids)) * _BINS, sizes) + (values & np.uint64(_BINS - 1)).astype(np.int64)
            fine = np.bincount(place, minlength=len(ids) * _BINS).reshape(-1, _BINS)
            odd = np.packbits((fine & 1).astype(np.uint8), axis=1)
            fine = np.minimum(fine, 255).astype(np.uint8)
            signing = np.zeros(len(ids), bool)
            same = []
            for i, doc_id in enumerate(ids):
                if doc_id is not None and sizes[i]:
                    own = values[offsets[i]:offsets[i + 1]]
                    digest = np.array([own.sum(), mix(own).sum(), sizes[i]], np.uint64).tobytes()
                    if (first := known.setdefault(digest, doc_id)) != doc_id:
                        same.append((doc_id, first))
                    else:
                        signing[i] = True
            if len(known) > 500_000:
                known = {}
            yield _rows("doc", ids, sizes.tolist(), [b.tobytes() for b in odd], [i % partitions for i in range(len(ids))],
                        [b.tobytes() for b in fine])
            if same:
                yield _rows("same", *zip(*same), [None] * len(same), [i % partitions for i in range(len(same))])
            marks, owner = signatures(values, offsets)
            held.append((marks[signing[owner]], np.array([i or 0 for i in ids], np.int64)[owner[signing[owner]]]))
            if sum(len(m) for m, _ in held) >= HELD_SIGNATURES:
                yield deal(held)
                held = []
        if held:
            yield deal(held)

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        marks, ids = map(np.concatenate, zip(*held))
        part = (marks % np.uint64(partitions)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(partitions + 1))
        # Five more bytes tell the signatures of a partition apart; a chance match is caught by the comparison.
        short = (marks[order] // np.uint64(partitions)).view(np.uint8).reshape(-1, 8)[:, :5]
        whose = ids[order]
        full = np.flatnonzero(np.diff(cuts)).tolist()
        return _rows("sign", [None] * len(full), [None] * len(full), [
            short[cuts[p]:cuts[p + 1]].tobytes() + whose[cuts[p]:cuts[p + 1]].tobytes() for p in full], full)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, ids = [], []
        for batch in batches:
            kinds = np.array(batch.column("kind").to_pylist(), object)
            if (kinds != "sign").any():
                yield _result(batch.filter(pa.array(kinds != "sign")))
            for raw in batch.filter(pa.array(kinds == "sign")).column("data").to_pylist():
                n = len(raw) // 13
                wide = np.zeros((n, 8), np.uint8)
                wide[:, :5] = np.frombuffer(raw, np.uint8, 5 * n).reshape(n, 5)
                marks.append(wide.view(np.uint64)[:, 0])
                ids.append(np.frombuffer(raw, np.int64, n, 5 * n))
        if not marks:
            return
        marks, ids = np.concatenate(marks), np.concatenate(ids)
        order = np.lexsort((ids, marks))
        marks, ids = marks[order], ids[order]
        starts = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        sizes = np.diff(np.append(starts, len(marks)))
        least = np.repeat(ids[starts], sizes)
        pairs = np.unique(np.column_stack([ids, least])[ids != least], axis=0)
        yield pa.record_batch([pa.array(["pair"] * len(pairs), pa.string()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]),
                               *[pa.nulls(len(pairs), pa.binary())] * 2], ["kind", "a", "b", "data", "fine"])
        groups = {np.unique(ids[s:s + n]).tobytes() for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist())}
        groups = [g for g in groups if len(g) > 16]
        yield pa.record_batch([pa.array(["group"] * len(groups), pa.string()), pa.nulls(len(groups), pa.int64()),
                               pa.nulls(len(groups), pa.int64()), pa.array(groups, pa.binary()),
                               pa.nulls(len(groups), pa.binary())], ["kind", "a", "b", "data", "fine"])

    (docs.select("doc_id", "text").mapInArrow(sign, "kind string, a long, b long, data binary, fine binary, part int")
     .repartitionById(partitions, F.col("part"))
     .mapInArrow(meet, "kind string, a long, b long, data binary, fine binary").write.partitionBy("kind").parquet(path))


def _rows(kind: str, a, b, data, part, fine=None) -> pa.RecordBatch:
    return pa.record_batch([pa.array([kind] * len(part), pa.string()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                            pa.array(data, pa.binary()), pa.array(fine or [None] * len(part), pa.binary()),
                            pa.array(part, pa.int32())], ["kind", "a", "b", "data", "fine", "part"])


def _result(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(["kind", "a", "b", "data", "fine"])


def _histograms(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _BINS).astype(np.int16)


def _parities(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _BINS // 64)


def _bins_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Bins whose parity differs; each takes a shingle that only one of the sets has."""
    return np.bitwise_count(one ^ two).sum(1, dtype=np.int64)


def _possible_pairs(pairs: DataFrame, rows: DataFrame, sketch: str) -> DataFrame:
    """Pairs that a sketch (``data`` or ``fine``) does not rule out: sets differ at least as much as their sketches."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()) * (100 - SIMILARITY) // (100 + SIMILARITY)
            a, b = batch.column("sketch_a"), batch.column("sketch_b")
            apart = (_bins_apart(_parities(a), _parities(b)) if sketch == "data"
                     else np.abs(_histograms(a) - _histograms(b)).sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most))

    for end in ("a", "b"):
        side = rows.select(F.col("a").alias(end), F.col("b").alias(f"size_{end}"), F.col(sketch).alias(f"sketch_{end}"))
        pairs = pairs.join(side, end)
    return pairs.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(bound, "a long, b long").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts are similar, by their whole shingle sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = texts_of(docs.select("doc_id", "text"), ids, ["doc_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1 << 20):
            sets = [shingle_sets(*utf8_buffer(batch.column(c))) for c in ("text", "other")]
            linked = []
            for i in range(batch.num_rows):
                one, two = (values[offsets[i]:offsets[i + 1]] for values, offsets in sets)
                shared = len(one) + len(two) - len(np.union1d(one, two))
                linked.append(100 * shared >= SIMILARITY * (len(one) + len(two) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = pairs.join(texts.withColumnRenamed("doc_id", "b"), "b")
    both = one.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("other")), "a")
    return both.select("a", "b", "text", "other").mapInArrow(compare, "a long, b long")


def _unsettled_pairs(groups: DataFrame, docs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of a group in different components whose parities do not rule out that they are similar.

    Groups are compared tile by tile, so a task holds at most two tiles.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                ids = np.frombuffer(raw, np.int64)
                key = int(np.frombuffer(raw, np.uint64).sum() & np.uint64(2**62 - 1))
                yield pa.record_batch([pa.array(np.full(len(ids), key)), pa.array(ids)], ["key", "doc_id"])

    known = components.select(F.col("node").alias("doc_id"), "component")
    rows = (groups.select("data").mapInArrow(members, "key long, doc_id long").distinct()
            .join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    open_groups = (rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                           F.count("doc_id").alias("n")).filter("x <> y").select("key", "n"))
    tiles = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("doc_id"), tiles)
    placed = (rows.join(open_groups, "key").join(docs.select(F.col("a").alias("doc_id"), F.col("b").alias("size"), "data"), "doc_id")
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
              .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                      "doc_id", "component", "size", "data"))

    def compare(table: pa.Table) -> pa.Table:
        ids, component, size = (table.column(c).to_numpy() for c in ("doc_id", "component", "size"))
        odd = _parities(table.column("data"))
        out = []
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            most = (size[i] + size[rest]) * (100 - SIMILARITY) // (100 + SIMILARITY)
            near = (component[rest] != component[i]) & (np.abs(size[rest] - size[i]) <= most)
            at = np.flatnonzero(near) + i + 1
            at = at[_bins_apart(odd[at], odd[i]) <= most[at - i - 1]]
            out.append(np.column_stack([np.maximum(ids[at], ids[i]), np.minimum(ids[at], ids[i])]))
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *out])
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return placed.groupBy("key", "x", "y").applyInArrow(compare, "a long, b long").filter("a <> b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable through similar texts.  Texts
    without words are linked with nothing.  Rows that repeat a ``doc_id`` are one
    document with several texts; rows without an id get no component.
    """
    spark = docs.sparkSession
    root = fresh_folder(spark, "similar")
    _candidates(docs, f"{root}/found")
    schema = "a long, b long, data binary, fine binary, kind string"
    found = spark.read.schema(schema).parquet(f"{root}/found")
    kind = lambda name: found.filter(F.col("kind") == name)
    same = kind("same").select("a", "b")
    _possible_pairs(kind("pair").select("a", "b").distinct(), kind("doc"), "data").write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))
    similar_pairs(nearest, docs).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links").union(same)
    components = connected_components(links)
    end = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    apart = (pairs.join(nearest, ["a", "b"], "left_anti").join(end("a"), "a", "left").join(end("b"), "b", "left")
             .filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
    apart = _unsettled_pairs(kind("group"), kind("doc"), components).union(apart).distinct()
    _possible_pairs(apart, kind("doc"), "fine").write.parquet(f"{root}/open")
    more = spark.read.parquet(f"{root}/open")
    if not more.isEmpty():
        similar_pairs(more, docs).write.parquet(f"{root}/more")
        components = connected_components(links.union(spark.read.parquet(f"{root}/more")))
    rows = kind("doc").select(F.col("a").alias("doc_id"), F.col("b").alias("n_shingles"))
    return rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The row of each group of similar documents that has the smallest id, with all its columns."""
    gone = near_duplicates(docs).filter("component_id <> doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicates(read_documents(spark, folder))
