"""Removing passages that occur earlier in the corpus, by sorting suffixes.

Every byte covered by a ``LENGTH``-byte string that also starts earlier goes.  A
suffix array of the whole corpus would fit no machine, so strings are dealt out
by content first: each 100-byte window belongs to the smallest hash of the short
strings inside it, and neighbouring windows mostly share it.  Equal windows thus
meet in one partition as parts of short runs of text.

Runs with equal text collapse to the first one.  Wherever different runs share a
key, their texts are joined and their suffixes sorted in two stages: only suffixes
smaller than their successor are compared directly, all others are placed by a
scan over the buckets of first bytes.  Neighbours in that order with a common
prefix of ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import (blocks, eight_bytes, gather_runs, mix, range_hashes, read_documents,
                                shuffle_partitions, texts_of, utf8_buffer)
from courtside.session import fresh_folder

LENGTH = 100
#: Bytes of the short strings whose smallest hash names a window: 16 + 16 + 8, as they are hashed.
ANCHOR = 40
#: Most windows in one run; longer ones (of periodic text) are cut.
RUN = 4096
#: Different runs under one key beyond which each window goes to a partition of its own hash.
CROWDED = 4096
#: Runs that a task sorts at once, and bytes of text whose suffixes it sorts at once; runs of one key stay together.
SORTED_RUNS = 1 << 18
SORTED_BYTES = 1 << 20

_NO_ID = -(1 << 63)
_STEPS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_RUN = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("version", "<u4"), ("start", "<u4"), ("n", "<u2"),
                 ("periodic", "?")])


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from every place that has as many."""
    eight = eight_bytes(data) * _STEPS[0]
    eight ^= eight >> np.uint64(32)
    sixteen = eight[:-8] * _STEPS[1]
    sixteen += eight[8:]
    out = sixteen[:len(data) - ANCHOR + 1] * _STEPS[2]
    out += sixteen[16:16 + len(out)]
    out *= _STEPS[3]
    out += eight[32:32 + len(out)]
    out ^= out >> np.uint64(32)
    out *= _STEPS[0]
    out ^= out >> np.uint64(29)
    return out


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every run of windows with one key: key, content hash, first byte, windows, and whether it may repeat itself."""
    n, width = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    least = anchors = anchor_hashes(data)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:][:n])
    cut = np.zeros(n + 1, bool)
    cut[0] = cut[n] = True
    cut[1:n] = least[1:] != least[:-1]
    ends = offsets[1:]
    cut[ends[ends < n]] = True
    lasts = ends - LENGTH + 1  # behind the last window of each text
    cut[lasts[(lasts > 0) & (lasts < n)]] = True
    starts = np.flatnonzero(cut)
    starts, sizes = starts[:-1], np.diff(starts)
    pieces = -(-sizes // RUN)
    if (pieces > 1).any():
        place = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, sizes = np.repeat(starts, pieces) + place * RUN, np.repeat(sizes, pieces) - place * RUN
        sizes = np.minimum(sizes, RUN)
    inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")]
    starts, sizes = starts[inside], sizes[inside]
    key = least[starts]
    # Two equal windows of a run hold the string behind the key at two places.
    short = np.append(anchors.astype(np.uint32), np.zeros(2 * width, np.uint32))
    near = np.lib.stride_tricks.sliding_window_view(short, 2 * width - 1)[starts] == key.astype(np.uint32)[:, None]
    near &= np.arange(2 * width - 1) < (sizes + width - 1)[:, None]
    periodic = (sizes > width) | (near.sum(1) > 1)
    return key, range_hashes(data, starts, starts + sizes + LENGTH - 1), starts, sizes, periodic


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in the order of at least their first ``LENGTH`` bytes.

    ``text`` ends with a 0 byte.  First stage: the suffixes that are smaller than
    their successor are sorted directly.  Second stage: a scan over the buckets
    puts the suffix before each sorted one at the next free place of its bucket.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n))
    rises = np.append(text[1:][change] > text[:-1][change], True)
    smaller = rises[following]  # than the suffix behind it
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(text[direct], kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def place_before(sorted_now: np.ndarray) -> None:
        before = sorted_now[sorted_now > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        values, cuts = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, cuts[1:])):
            induced[value].append(part)

    for byte in range(256):
        at = 0
        while at < len(induced[byte]):  # grows while a byte repeats
            order.append(induced[byte][at])
            place_before(induced[byte][at])
            at += 1
        own = direct[bounds[byte]:bounds[byte + 1]]
        if len(own):
            if byte:
                own = own[np.argsort(np.ascontiguousarray(windows[own]).view(f"S{LENGTH}")[:, 0], kind="stable")]
            order.append(own)
            place_before(own)
    return np.concatenate(order)


def common_prefix(text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``one`` and ``two``, up to ``LENGTH``."""
    length = np.zeros(len(one), np.int64)
    going = np.arange(len(one))
    for i in range(LENGTH):
        going = going[text[one[going] + i] == text[two[going] + i]]
        length[going] = i + 1
    return length


def repeats(texts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Windows of the runs that also start earlier, as runs of (doc, version, start, n).

    ``texts`` has the bytes of all runs (each ``n + LENGTH - 1``), one after the other.
    """
    sizes = runs["n"].astype(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    text = np.zeros(len(texts) + len(runs), np.uint8)
    owner = np.repeat(np.arange(len(runs)), sizes)
    # 0 ends a run; 0xC0 never occurs in UTF-8 and stands for a NUL of the text.
    text[np.arange(len(texts)) + owner] = np.where(texts == 0, 0xC0, texts)
    order = sort_suffixes(text)
    firsts = begins + np.arange(len(runs))
    run = np.searchsorted(firsts, order, "right") - 1
    inside = order - firsts[run] < runs["n"][run]
    order, run = order[inside], run[inside]
    if not len(order):
        return runs[:0]
    place = runs["start"][run] + (order - firsts[run])
    group = np.concatenate([[0], np.cumsum(common_prefix(text, order[:-1], order[1:]) < LENGTH)])
    by = np.lexsort((place, runs["version"][run], runs["doc"][run], group))
    return _later(group[by], runs["doc"][run][by], runs["version"][run][by], place[by], np.ones(len(by), np.int64))


def _later(group, doc, version, start, n) -> np.ndarray:
    """Of rows sorted by group, then place: those that start later than their group's first."""
    first = np.concatenate([[True], group[1:] != group[:-1]])
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    late = (doc != doc[lead]) | (version != version[lead]) | (start != start[lead])
    out = np.zeros(int(late.sum()), _RUN)
    out["doc"], out["version"], out["start"], out["n"] = doc[late], version[late], start[late], n[late]
    return out


def _split(runs: np.ndarray, part: np.ndarray, partitions: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(partitions + 1))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        yield p, order[cuts[p]:cuts[p + 1]]


def _columns(runs: np.ndarray) -> bytes:
    """The runs' fields one after the other, which compresses far better than row by row."""
    return b"".join(np.ascontiguousarray(runs[f]).tobytes() for f in _RUN.names)


def _rows(raw: bytes) -> np.ndarray:
    out, at = np.zeros(len(raw) // _RUN.itemsize, _RUN), 0
    for f in _RUN.names:
        out[f] = np.frombuffer(raw, _RUN[f], len(out), at)
        at += len(out) * _RUN[f].itemsize
    return out


def _table(kind: str, runs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([kind] * len(runs), pa.string()), pa.array(runs["doc"]),
                            pa.array(runs["version"].astype(np.int64)), pa.array(runs["start"].astype(np.int64)),
                            pa.array(runs["n"].astype(np.int64)), pa.array(runs["key"].view(np.int64))],
                           ["kind", "doc", "version", "start", "n", "key"])


_SCHEMA = "kind string, doc long, version long, start long, n long, key long"


def _sorted_runs(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs["start"], runs["version"], runs["doc"], runs["content"], runs["key"]))]


def _key_shares(runs: list[np.ndarray], partitions: int, shares: int) -> Iterator[list[np.ndarray]]:
    """The places, in each array of one partition's runs, of those in every share of the keys."""
    slots = [(r["key"] // np.uint64(partitions) % np.uint64(shares)).astype(np.uint32) for r in runs]
    for share in range(shares):
        yield [np.flatnonzero(slot == share) for slot in slots]


def _same_content(runs: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum((runs["key"][1:] != runs["key"][:-1]) | (runs["content"][1:] != runs["content"][:-1]))])


def _find_runs(docs: DataFrame, partitions: int, path: str) -> None:
    """Store runs that repeat an earlier run (``copy``) and first runs that share a key with other text.

    The latter are ``open``, or ``crowded`` when very many share the key.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(block.column("text"))
            key, content, start, n, periodic = window_runs(data, offsets)
            row = np.searchsorted(offsets, start, "right") - 1
            runs = np.zeros(len(key), _RUN)
            runs["key"], runs["content"], runs["n"], runs["start"] = key, content, n, start - offsets[row]
            runs["periodic"] = periodic
            runs["doc"] = block.column("doc").to_numpy()[row]
            runs["version"] = block.column("version").to_numpy()[row]
            if not len(runs):
                continue
            runs = _sorted_runs(runs)
            group = _same_content(runs)
            copies = _later(group, runs["doc"], runs["version"], runs["start"], runs["n"])
            runs = runs[np.concatenate([[True], group[1:] != group[:-1]])]
            parts = list(_split(runs, (runs["key"] % np.uint64(partitions)).astype(np.int64), partitions))
            yield pa.record_batch([pa.array([p for p, _ in parts] + [int(runs["key"][0]) % partitions], pa.int32()),
                                   pa.array([False] * len(parts) + [True]),
                                   pa.array([_columns(runs[i]) for _, i in parts] + [_columns(copies)], pa.binary())],
                                  ["part", "copies", "runs"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for copies, raw in zip(batch.column("copies").to_pylist(), batch.column("runs").to_pylist()):
                if copies:
                    yield _table("copy", _rows(raw))
                else:
                    found.append(_rows(raw))
        for share in _key_shares(found, partitions, 1 + sum(map(len, found)) // SORTED_RUNS):
            runs = _sorted_runs(np.concatenate([np.zeros(0, _RUN), *[r[i] for r, i in zip(found, share)]]))
            if not len(runs):
                continue
            group = _same_content(runs)
            yield _table("copy", _later(group, runs["doc"], runs["version"], runs["start"], runs["n"]))
            runs = runs[np.concatenate([[True], group[1:] != group[:-1]])]
            first = np.concatenate([[True], runs["key"][1:] != runs["key"][:-1]])
            sharing = np.diff(np.append(np.flatnonzero(first), len(runs)))[np.cumsum(first) - 1]
            yield _table("open", runs[((sharing > 1) | runs["periodic"]) & (sharing <= CROWDED)])
            yield _table("crowded", runs[sharing > CROWDED])

    (docs.select("doc", "version", "text").mapInArrow(cut, "part int, copies boolean, runs binary")
     .repartitionById(partitions, F.col("part")).mapInArrow(meet, _SCHEMA).write.partitionBy("kind").parquet(path))


def _per_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "n", "key", "kind")).alias("runs"))


def _sort_open_runs(docs: DataFrame, runs: DataFrame, partitions: int) -> DataFrame:
    """Repeats among the open runs, found by sorting the suffixes of their texts.

    The windows of crowded runs have their own hash as key, so they are compared by it and need no text.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(block.column("text"))
            column = block.column("runs")
            inner, cuts = column.flatten(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            row = np.repeat(np.arange(block.num_rows), np.diff(cuts))
            start, n, key = (inner.field(f).to_numpy() for f in ("start", "n", "key"))
            key = key.view(np.uint64)
            crowded = np.array(inner.field("kind").to_pylist(), object) == "crowded"
            times, single = np.where(crowded, n, 1), crowded
            if crowded.any():  # every window of such a run stands for itself
                place = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
                single = np.repeat(crowded, times)
                row, start, n, key = (np.repeat(v, times) for v in (row, start, n, key))
                start, n = start + place, np.where(single, 1, n)
                at = (offsets[row] + start)[single]
                key = key.copy()
                key[single] = range_hashes(data, at, at + LENGTH)
            out = np.zeros(len(row), _RUN)
            out["key"], out["start"], out["n"], out["content"] = key, start, n, single
            out["doc"], out["version"] = block.column("doc").to_numpy()[row], block.column("version").to_numpy()[row]
            begin = offsets[row] + start
            bytes_of = np.where(single, 0, n + LENGTH - 1)
            parts = list(_split(out, (key % np.uint64(partitions)).astype(np.int64), partitions))
            yield pa.record_batch([
                pa.array([p for p, _ in parts], pa.int32()), pa.array([_columns(out[i]) for _, i in parts], pa.binary()),
                pa.array([gather_runs(data, begin[i], bytes_of[i]).tobytes() for _, i in parts], pa.binary())],
                ["part", "runs", "texts"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, texts = [], []
        for batch in batches:
            runs += map(_rows, batch.column("runs").to_pylist())
            texts += [np.frombuffer(t, np.uint8) for t in batch.column("texts").to_pylist()]
        sizes = [np.where(r["content"], 0, r["n"].astype(np.int64) + LENGTH - 1) for r in runs]
        begins = [np.cumsum(n) - n for n in sizes]
        shares = 1 + max(sum(map(len, texts)) // SORTED_BYTES, sum(map(len, runs)) // SORTED_RUNS)
        for share in _key_shares(runs, partitions, shares):
            some = np.concatenate([np.zeros(0, _RUN), *[r[i] for r, i in zip(runs, share)]])
            text = np.concatenate([np.zeros(0, np.uint8), *[
                gather_runs(t, b[i], n[i]) for t, b, n, i in zip(texts, begins, sizes, share)]])
            single = some["content"] == 1
            if not single.all():
                yield _table("sorted", repeats(text, some[~single]))
            windows = _sorted_runs(some[single])
            if len(windows):
                yield _table("sorted", _later(_same_content(windows), *(windows[f] for f in ("doc", "version", "start", "n"))))

    touched = texts_of(docs, runs.select("doc", "version"), ["doc", "version"]).join(_per_document(runs), ["doc", "version"])
    return (touched.select("doc", "version", "text", "runs").mapInArrow(fetch, "part int, runs binary, texts binary")
            .repartitionById(partitions, F.col("part")).mapInArrow(compare, _SCHEMA))


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` with ``_rest`` (the bytes that stay), ``_n_removed`` and ``_n_spans``.

    With ``as_text`` the rest is a string; a cut may fall inside a character, whose
    stray bytes then go too.  The first occurrence, by ``doc_id`` and place, stays whole.  Strings are
    judged on the texts as given.  A null text counts as empty, a null
    ``doc_id`` comes before all others, rows that repeat a ``doc_id`` with
    another text follow each other by checksum, and equal rows are one document.
    """
    spark, columns = docs.sparkSession, docs.columns
    partitions, root = shuffle_partitions(spark), fresh_folder(spark, "suffixes")
    text = F.coalesce(F.col("text"), F.lit(""))
    own = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("own")
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.crc32(text.cast("binary")).alias("version"),
                       text.alias("text"), own)
    _find_runs(docs, partitions, f"{root}/runs")
    runs = spark.read.schema("doc long, version long, start long, n long, key long, kind string").parquet(f"{root}/runs")
    _sort_open_runs(docs, runs.filter("kind in ('open', 'crowded')"), partitions).write.parquet(f"{root}/sorted")
    late = runs.filter("kind = 'copy'").unionByName(spark.read.schema(_SCHEMA).parquet(f"{root}/sorted"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(block.column("text"))
            column = block.column("runs")
            inner = column.flatten()
            row = np.repeat(np.arange(block.num_rows), column.value_lengths().to_numpy())
            begin = offsets[row] + inner.field("start").to_numpy()
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + inner.field("n").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            opens[heads] = gone[heads]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
            rest = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            rest = pa.array([r.decode("utf-8", "ignore") for r in rest] if as_text else rest, pa.string() if as_text else pa.binary())
            yield pa.record_batch([block.column("own"), rest,
                                   pa.array(removed[offsets[1:]] - removed[offsets[:-1]]),
                                   pa.array(spans[offsets[1:]] - spans[offsets[:-1]])],
                                  ["own", "_rest", "_n_removed", "_n_spans"])

    ids = late.select("doc", "version").distinct()
    own_type, kind = docs.schema["own"].dataType.simpleString(), "string" if as_text else "binary"
    cut = (texts_of(docs, ids, ["doc", "version"]).join(_per_document(late), ["doc", "version"])
           .select("text", "runs", "own").mapInArrow(remove, f"own {own_type}, _rest {kind}, _n_removed long, _n_spans long"))
    whole = texts_of(docs, ids, ["doc", "version"], "left_anti").select(
        "own", F.col("text").cast(kind).alias("_rest"), F.lit(0).cast("long").alias("_n_removed"),
        F.lit(0).cast("long").alias("_n_spans"))
    rest = cut.unionByName(whole)
    return rest.select(*[F.col(f"own.`{c}`") for c in columns if c != "text"], "_rest", "_n_removed", "_n_spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; texts of which nothing stays go."""
    rest = remove_repeats(docs, as_text=True).filter((F.octet_length("_rest") > 0) | (F.col("_n_removed") == 0))
    return rest.select(*[F.col("_rest").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and passages removed from every document, and the digest of what stays."""
    rest = remove_repeats(read_documents(spark, folder))
    return rest.select("doc_id", (F.octet_length("_rest") + F.col("_n_removed")).cast("long").alias("n_bytes"),
                       F.col("_n_removed").alias("n_removed"), F.col("_n_spans").alias("n_spans"),
                       F.sha2("_rest", 256).alias("kept_sha256"))
