"""Vectorised text primitives shared by the corpus operators.

Arrow hands a batch of texts over as one byte buffer plus offsets, so words,
word hashes and byte windows of thousands of documents are found with a few
NumPy passes and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space and the controls tab to carriage return.
SPACE_CHARS = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 2 << 20
#: Ids that a join may broadcast.
BROADCAST_IDS = 1_000_000

#: Byte ranges above this size are hashed by a digest.
DIGEST_BYTES = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE_CHARS.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id's decimal text, modulo ``folds`` (null id: null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text; one row is never split."""
    for batch in batches:
        _, offsets = utf8_buffer(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and the n + 1 offsets of the texts (null: empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross texts."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = offsets[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` (and the one behind it) as one number; zeros follow the end."""
    return np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they lie.

    Eight bytes at a time are mixed in.  Ranges over ``DIGEST_BYTES``, which are
    rare, get the start of a BLAKE2 digest instead.
    """
    data = _LOWER[data] if lower else data
    wide, left = eight_bytes(data), ends - starts
    out = mix((wide[starts] & _FIRST_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD)
    more = np.flatnonzero(left > 8)
    for at in range(8, DIGEST_BYTES, 8):
        if not len(more):
            return out
        rest = left[more] - at
        out[more] = mix(out[more] * _ODD + (wide[starts[more] + at] & _FIRST_BYTES[np.minimum(rest, 8)]))
        more = more[rest > 8]
    for i in more.tolist():
        digest = blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def texts_of(docs: DataFrame, ids: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``columns`` occur in ``ids`` (or do not, with ``left_anti``).

    Up to ``BROADCAST_IDS`` ids are broadcast, so the texts stay where they are; more go through a shuffle.
    """
    ids = ids.distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, columns, how)


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each distinct byte range, the number of one range that has it, and every range's place among them."""
    return np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every run, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class DistinctEncoder:
    """Encodes byte ranges, working out each distinct range once and remembering about ``limit`` of them.

    When half as many are new, those not used since the last such time are forgotten.
    """

    def __init__(self, encode, limit: int = 600_000):
        """``encode`` turns a list of strings into a list of byte strings."""
        self._encode, self._limit, self._known, self._older = encode, limit, {}, {}

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The encoded distinct ranges, and for every range its place among them."""
        if len(self._known) > self._limit // 2:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        hashes, first, place = distinct_ranges(data, starts, ends)
        hashes = hashes.tolist()
        known.update((h, older[h]) for h in hashes if h in older)
        new = [i for i, h in enumerate(hashes) if h not in known]
        if new:
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in spans]
            known.update(zip([hashes[i] for i in new], self._encode(texts)))
        return [known[h] for h in hashes], place
