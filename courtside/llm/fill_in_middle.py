"""Rearranging documents so that a left-to-right model learns to fill in a missing middle.

A text is cut at two random places between units (words and single other
characters, or plain characters) and put together with markers as prefix, suffix
and middle, or as suffix, prefix and middle.  Some documents stay plain.

Texts are handled as UTF-8 bytes.  For the conversion between bytes and characters
only the characters of more than one byte are recorded, with the bytes that they
have too many; a binary search among them corrects a place, and plain ASCII text
needs no correction at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import blocks, read_documents, utf8_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that are rearranged, and of these those that start with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass
class CharacterIndex:
    """Characters of more than one byte: their first bytes, and the excess bytes of all up to each."""

    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> CharacterIndex:
        places = np.flatnonzero(data >= 0xC0)
        lead = data[places]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(places, np.concatenate([[0], np.cumsum(more)]))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Number of characters before each byte place (a character's first byte or the end)."""
        return at - self.excess[np.searchsorted(self.places, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte place of each character, given by its number."""
        return at + self.excess[np.searchsorted(self.places - self.excess[:-1], at)]


def word_units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every unit: a run of ASCII letters, or any other single character."""
    letter = _LETTERS[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each document, fixed by its id and the seed."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def rearrange(docs: DataFrame, seed: int = 1, by_character: bool = False) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``form`` is ``psm``, ``spm`` or ``plain``; a plain text has no cuts, so its two
    lengths are null.  Texts that hold a marker stay plain, as do empty ones; a null
    text counts as empty.  Choices depend on the id and ``seed`` alone: repeated rows
    get equal results, and rows without an id all use the same choices.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(block.column("text"))
            index, begins = CharacterIndex.of(data), offsets[:-1]
            draws = _draws(block.column("doc_id").to_pylist(), seed)
            if by_character:
                firsts = index.characters(offsets)
            else:
                units = np.append(word_units(data, offsets), len(data))
                firsts = np.searchsorted(units, offsets)
            n = np.diff(firsts)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1) + firsts[:-1, None]
            cuts = index.bytes(cuts) if by_character else units[cuts]
            raw = data.tobytes()
            marked = any(m in raw for m in markers)
            forms, outputs = [], []
            for i, (begin, end, one, two) in enumerate(zip(begins.tolist(), offsets[1:].tolist(), *cuts.T.tolist())):
                text = raw[begin:end]
                if not text or draws[i, 2] % 100 >= REARRANGED_PERCENT or marked and any(m in text for m in markers):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, suffix = markers[0] + raw[begin:one], markers[1] + raw[two:end]
                suffix_first = draws[i, 3] % 100 < SUFFIX_FIRST_PERCENT
                forms.append("spm" if suffix_first else "psm")
                outputs.append((suffix + prefix if suffix_first else prefix + suffix) + markers[2] + raw[one:two])
            plain = np.array(forms) == "plain"
            places = index.characters(np.column_stack([begins, cuts]))
            yield pa.record_batch([block.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                                   *[pa.array(size, pa.int64(), mask=plain) for size in np.diff(places, axis=1).T],
                                   pa.array(outputs, pa.string())], [f.split()[0] for f in _RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _RESULT)


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    middle = F.substring_index(output, MIDDLE, -1)
    front = F.substring_index(output, MIDDLE, 1)
    prefix = F.when(form == "psm", F.substring_index(front, SUFFIX, 1)).otherwise(F.substring_index(front, PREFIX, -1))
    suffix = F.when(form == "psm", F.substring_index(front, SUFFIX, -1)).otherwise(F.substring_index(front, PREFIX, 1))
    return F.when(form == "plain", output).otherwise(
        F.concat(F.replace(prefix, F.lit(PREFIX), F.lit("")), middle, F.replace(suffix, F.lit(SUFFIX), F.lit(""))))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and lengths of every rearranged document, with digests of the output and of the text rebuilt from it."""
    rows = rearrange(read_documents(spark, folder))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
