"""Token-id files in patched frame-of-reference blocks.

A shard file holds the ids of a run of documents in ascending ``doc_id`` order:

    magic | blocks | doc_ids | missing ids | token starts | block starts | sizes

A block packs ``BLOCK`` ids: their minimum is subtracted and the rest stored at
the bit width that fits all but a few of them.  Those few lie behind the packed
bits as a list of positions and values.  ``block starts`` are byte offsets, so a
reader can fetch any run of tokens without decoding what lies before it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.bpe import read_vocabulary
from courtside.llm.text import (SPACE_CHARS, blocks, distinct_ranges, gather_runs, read_documents,
                                shuffle_partitions, utf8_buffer, word_bounds)
from courtside.session import file_system, fresh_folder

MAGIC = b"TOKPFOR1"
BLOCK = 1024
#: Share of a block's ids that its bit width must hold; the others are exceptions.
PACKED_SHARE = 0.98
_HEAD = np.dtype([("least", "<u4"), ("ids", "<u2"), ("exceptions", "<u2"), ("width", "<u4")])


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` (unsigned 32-bit) as bytes, and each block's first byte."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return b"", np.zeros(0, np.int64)
    padded = np.concatenate([ids, np.full(n * BLOCK - len(ids), ids[-1], np.uint32)]).reshape(n, BLOCK)
    least = padded.min(1)
    rest = padded - least[:, None]
    kth = int(PACKED_SHARE * (BLOCK - 1))
    bound = np.partition(rest, kth, 1)[:, kth]
    widths = np.ceil(np.log2(bound.astype(np.float64) + 1)).astype(np.int64)
    parts = []
    for i in range(n):
        width = int(widths[i])
        over = np.flatnonzero(rest[i] >> np.uint64(width)) if width < 32 else np.zeros(0, np.int64)
        head = np.array([(least[i], min(BLOCK, len(ids) - i * BLOCK), len(over), width)], _HEAD)
        bits = np.unpackbits(rest[i].astype("<u4").view(np.uint8), bitorder="little").reshape(BLOCK, 32)[:, :width]
        parts.append(head.tobytes() + np.packbits(bits, bitorder="little").tobytes()
                     + over.astype("<u2").tobytes() + rest[i][over].astype("<u4").tobytes())
    lengths = np.fromiter(map(len, parts), np.int64, n)
    return b"".join(parts), np.cumsum(lengths) - lengths


def unpack_block(raw: memoryview) -> np.ndarray:
    """The ids of the block that begins at ``raw``."""
    head = np.frombuffer(raw, _HEAD, 1)[0]
    width, over, at = int(head["width"]), int(head["exceptions"]), _HEAD.itemsize
    bits = np.zeros((BLOCK, 32), np.uint8)
    packed = np.frombuffer(raw, np.uint8, BLOCK * width // 8, at)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(BLOCK, width)
    rest = np.packbits(bits, bitorder="little").view("<u4")
    at += len(packed)
    places = np.frombuffer(raw, "<u2", over, at)
    rest[places] = np.frombuffer(raw, "<u4", over, at + 2 * over)
    return (rest + head["least"])[:int(head["ids"])]


class ShardWriter:
    """Writes the ids of documents one after the other; the file appears under its name when it is complete."""

    def __init__(self, path: str):
        self._fs, self._path = file_system(path)
        self._part = f"{self._path}.{uuid.uuid4().hex}"
        self._fs.create_dir(os.path.dirname(self._path), recursive=True)
        self._out = self._fs.open_output_stream(self._part)
        self._out.write(MAGIC)
        self._size, self._rest, self._starts = len(MAGIC), np.zeros(0, np.uint32), []
        self._doc_ids, self._missing, self._lengths = [], [], []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._missing.append(np.asarray(doc_ids.is_null()).astype(np.uint8))
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().astype("<i8"))
        self._lengths.append(lengths)
        ids = np.concatenate([self._rest, ids])
        full = len(ids) // BLOCK * BLOCK
        self._put(ids[:full])
        self._rest = ids[full:]

    def _put(self, ids: np.ndarray) -> None:
        packed, starts = pack_blocks(ids)
        self._out.write(packed)
        self._starts.append(starts + self._size)
        self._size += len(packed)

    def close(self) -> int:
        """Finish the file and return its number of ids."""
        self._put(self._rest)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        lengths, starts = join(self._lengths, "<i8"), join(self._starts, "<i8")
        index = [join(self._doc_ids, "<i8"), join(self._missing, "u1"), np.concatenate([[0], np.cumsum(lengths)]), starts]
        for part in index:
            self._out.write(part.tobytes())
        self._out.write(np.array([len(lengths), len(starts), self._size], "<i8").tobytes())
        self._out.close()
        self._fs.move(self._part, self._path)
        return int(lengths.sum())


def read_shard(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``doc_id``, first token's place in the file and ids of every document of a shard file."""
    files, inner = file_system(path)
    with files.open_input_file(inner) as f:
        raw = memoryview(f.read())
    if bytes(raw[:len(MAGIC)]) != MAGIC:
        raise ValueError(f"{path} is not a token file")
    docs, n_blocks, at = (int(x) for x in np.frombuffer(raw[-24:], "<i8"))
    doc_ids = np.frombuffer(raw, "<i8", docs, at)
    missing = np.frombuffer(raw, "u1", docs, at + 8 * docs)
    tokens = np.frombuffer(raw, "<i8", docs + 1, at + 9 * docs)
    starts = np.frombuffer(raw, "<i8", n_blocks, at + 17 * docs + 8)
    held, first, block = np.zeros(0, np.uint32), 0, 0  # the ids from place `first` up to block `block`
    for i in range(docs):
        begin, end = int(tokens[i]), int(tokens[i + 1])
        if end > first + len(held):
            more = [held[begin - first:]]
            first = begin
            while block * BLOCK < end:
                more.append(unpack_block(raw[int(starts[block]):]))
                block += 1
            held = np.concatenate(more)
        yield None if missing[i] else int(doc_ids[i]), begin, held[begin - first:end - first]


#: White space beyond ASCII and special-token brackets: texts with these are encoded whole.
_WHOLE = re.compile(rb"<\||\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
_SPACE = np.isin(np.arange(256), list(SPACE_CHARS.encode()))
_ALNUM = np.isin(np.arange(256), [i for i in range(128) if chr(i).isalnum()])
_MARK = np.isin(np.arange(256), [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"])


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which a byte-level vocabulary always splits, so that pieces can be encoded by themselves.

    A text is cut behind each word, before the white-space character that stands
    before a word, behind that character unless it is a blank (which joins the
    word), and between a plain letter or digit and a punctuation mark.
    """
    starts, ends = word_bounds(data, offsets)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = cut[ends] = True
    led = starts[~np.isin(starts, offsets)]
    cut[led - 1] = True
    cut[led[data[led - 1] != 32]] = True
    cut[1:-1] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    return np.flatnonzero(cut)


class PieceIds:
    """Ids of distinct pieces in one flat array, worked out once and remembered for up to ``limit`` pieces."""

    def __init__(self, encode, limit: int = 600_000):
        """``encode`` turns a list of strings into a list of id lists."""
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and the number of ids of each."""
        if len(self._known) > self._limit:
            self._forget()
        hashes, first, place = distinct_ranges(data, starts, ends)
        hashes, known = hashes.tolist(), self._known
        new = [i for i, h in enumerate(hashes) if h not in known]
        if new:
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            found = self._encode([raw[s:e].decode("utf-8", "replace") for s, e in spans])
            known.update(zip([hashes[i] for i in new], range(len(known), len(known) + len(new))))
            more = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self._starts = np.concatenate([self._starts, self._starts[-1] + more])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(more[-1]))])
        piece = np.fromiter(map(known.__getitem__, hashes), np.int64, len(hashes))[place]
        lengths = self._starts[piece + 1] - self._starts[piece]
        return gather_runs(self._ids, self._starts[piece], lengths), lengths


class TextEncoder:
    """Encodes blocks of texts with a byte-level vocabulary of the tokenizers library."""

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = PieceIds(self._encode)
        self._end = np.array([end_id], np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text closed by the end id, and the number of ids of each."""
        data, offsets = utf8_buffer(texts)
        cuts = piece_bounds(data, offsets)
        ids, lengths = self._pieces(data, cuts[:-1], cuts[1:])
        before = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(cuts, offsets)]
        raw = data.tobytes()
        parts = []
        whole = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in _WHOLE.finditer(raw)}
        for i in range(len(texts)):
            own = ids[before[i]:before[i + 1]]
            if i in whole:
                own = np.array(self._encode([raw[offsets[i]:offsets[i + 1]].decode()])[0], np.uint32)
            parts += [own, self._end]
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts)).reshape(-1, 2).sum(1)


@lru_cache(1)
def text_encoder(vocabulary: str, end_id: int) -> TextEncoder:
    """The process's encoder, which later tasks reuse with all the pieces that it knows."""
    return TextEncoder(vocabulary, end_id)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> list[tuple[int, str, int, int]]:
    """Encode every text and write one shard file per task below ``folder``.

    Files and their rows are in ascending ``doc_id`` order (nulls first).  A null
    text counts as empty and leaves just the end id; repeated rows are all
    written; an empty table leaves no documents.  Returns number, path,
    documents and ids of each file: a short list, one entry per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        encode, path, docs = text_encoder(shared.value, end_id), f"{folder}/ids-{number:06d}.bin", 0
        writer = ShardWriter(path)
        for block in blocks(batches, 4 << 20):
            ids, lengths = encode(block.column("text"))
            writer.add(block.column("doc_id"), lengths, ids)
            docs += len(lengths)
        yield pa.RecordBatch.from_pylist([{"number": number, "path": path, "docs": docs, "ids": writer.close()}])

    ordered = (docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return sorted(map(tuple, ordered.mapInArrow(write, "number long, path string, docs long, ids long").collect()))


def read_token_files(spark: SparkSession, files: list[tuple[int, str, int, int]]) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    before, rows = 0, []
    for _, path, docs, ids in files:
        if docs:
            rows.append((len(rows), path, before))
        before += ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(doc_id, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for doc_id, start, ids in read_shard(row["path"])]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.createDataFrame(rows, "number int, path string, before long")
    return (shards.repartitionById(max(1, len(rows)), F.col("number"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    files = write_token_files(read_documents(spark, folder), fresh_folder(spark, "token-files"),
                              read_vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, files)
