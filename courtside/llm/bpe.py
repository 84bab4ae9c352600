"""Byte-pair encoding and decoding with an existing vocabulary.

A pre-token starts as a doubly linked list of symbols.  Possible merges wait in a
priority queue ordered by rank, then position; an entry whose symbols have
changed since it was queued is stale and skipped.  Decoding joins the
vocabulary's strings.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import DistinctEncoder, blocks, read_documents, utf8_buffer, word_bounds

#: Unicode white space, as the vocabulary's split pattern understands it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@lru_cache(1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from the JSON text of its file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        # Ids of each byte inside a pre-token and at its end.
        self.inner, self.final = ([self.ids.get(s + end) for s in byte_symbols()] for end in ("", self.end))
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._split = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")

    def encode(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha():  # a single pre-token
            return self.merge(text.lower())
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            # Letter by letter: lower() on a whole word treats a final sigma differently.
            part = part.lower() if part.isascii() else "".join(map(str.lower, part))
            for token in self._split.findall(part):
                ids += self.merge(token)
        return ids

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.strings[i] for i in ids)

    def merge(self, token: str) -> list[int]:
        """Token ids of one pre-token."""
        raw = token.encode()
        ids: list[int | None] = [*map(self.inner.__getitem__, raw[:-1]), self.final[raw[-1]]]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges, last = self.merges, len(ids)
        queue = [(merges[a, b][0], i, merges[a, b][1], a, b)
                 for i, (a, b) in enumerate(zip(ids, ids[1:])) if (a, b) in merges]
        heapify(queue)
        while queue:
            _, i, new, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= last or ids[j] != b:
                continue
            ids[i], ids[j] = new, None
            after[i] = j = after[j]
            if j < last:
                before[j] = i
                if found := merges.get((new, ids[j])):
                    heappush(queue, (found[0], i, found[1], new, ids[j]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], new))):
                heappush(queue, (found[0], h, found[1], ids[h], new))
        return [i for i in ids if i is not None]


@lru_cache(1)
def word_encoder(vocabulary: str) -> DistinctEncoder:
    """The process's encoder of words into ids and strings, which later tasks reuse with all the words that it knows.

    No token spans white space, so a text's tokens are those of its words.
    """
    bpe = WordBpe(vocabulary)
    bpe.merge = lru_cache(300_000)(bpe.merge)  # words with different punctuation share it

    numbers, strings = ({i: f" {s}".encode() for i, s in table} for table in (
        ((i, i) for i in bpe.strings), bpe.strings.items()))

    def both(words: list[str]) -> list[tuple[bytes, bytes]]:
        encoded = map(bpe.encode, words)
        return [(b"".join(map(numbers.__getitem__, ids)), b"".join(map(strings.__getitem__, ids))) for ids in encoded]

    return DistinctEncoder(both)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text with the vocabulary file's JSON text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal ids joined by one space) and
    ``decoded`` (the text that the ids stand for), the last two binary.  A null text counts as
    empty and gives two empty values; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for block in blocks(batches, 4 << 20):
            data, offsets = utf8_buffer(block.column("text"))
            starts, ends = word_bounds(data, offsets)
            known, place = encoder(data, starts, ends)
            ids, strings = [k[0] for k in known], [k[1] for k in known]
            cuts = np.searchsorted(starts, offsets).tolist()
            rows = [place[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
            ids = [b"".join(map(ids.__getitem__, r)) for r in rows]
            yield pa.record_batch([
                block.column("doc_id"), pa.array([x.count(b" ") for x in ids], pa.int64()),
                pa.array([x[1:] for x in ids], pa.binary()),
                pa.array([b"".join(map(strings.__getitem__, r))[1:] for r in rows], pa.binary()),
            ], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_texts(read_documents(spark, folder), read_vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
