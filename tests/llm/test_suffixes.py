import hashlib
from collections import Counter

import numpy as np
from odd_documents import odd_documents

from courtside.llm import suffix_dedup
from courtside.llm.text import read_documents


def _brute_force(rows):
    """First occurrences of all windows in one dictionary."""
    def text(r):
        return (r.text or "").encode()

    from zlib import crc32
    ordered = sorted({(r.doc_id is not None, r.doc_id or 0, crc32(text(r)), text(r)) for r in rows})
    seen, result = {}, {}
    for doc in ordered:
        data, gone = doc[3], np.zeros(len(doc[3]), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc[:3], i)) != (doc[:3], i):
                gone[i:i + 100] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        result[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest())
    return Counter((r.doc_id, *result[r.doc_id is not None, r.doc_id or 0, crc32(text(r)), text(r)]) for r in rows)


def _found(docs):
    from pyspark.sql import functions as F

    rows = suffix_dedup.remove_repeats(docs).select(
        "doc_id", (F.octet_length("_rest") + F.col("_n_removed")), "_n_removed", "_n_spans", F.sha2("_rest", 256))
    return Counter(map(tuple, rows.collect()))


def test_suffix_order():
    rng = np.random.default_rng(4)
    for alphabet in (1, 2, 4, 200):
        text = np.append(rng.integers(1, alphabet + 1, 700), 0).astype(np.uint8)
        text[rng.integers(0, 700, 5)] = 0
        order = suffix_dedup.sort_suffixes(text)
        raw = text.tobytes()
        assert sorted(order.tolist()) == list(range(len(text)))
        heads = [raw[i:i + 100].split(b"\0")[0] for i in order]
        assert heads == sorted(heads)


def test_removal_equals_brute_force(spark, sf001):
    for docs in (odd_documents(spark), read_documents(spark, sf001), odd_documents(spark).limit(0)):
        assert _found(docs) == _brute_force(docs.select("doc_id", "text").collect())


def test_crowded_keys_are_split(spark):
    passage = "A passage of more than fifty characters that stands in very many documents, each time between other words. "
    rng = np.random.default_rng(6)
    word = lambda: "".join(map(chr, rng.integers(97, 123, 9)))
    rows = [(i, " ".join(word() for _ in range(12)) + " " + passage + " ".join(word() for _ in range(12 + i % 3)))
            for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert _found(docs) == _brute_force(docs.collect())


def test_texts_without_repeats(spark):
    docs = odd_documents(spark)
    want = [(r.doc_id, r.words, bytes(r._rest).decode("utf-8", "ignore")) for r in suffix_dedup.remove_repeats(docs).collect()
            if r._rest or not r._n_removed]
    rest = suffix_dedup.without_repeats(docs)
    assert rest.columns == docs.columns
    assert Counter((r.doc_id, r.words, r.text) for r in rest.collect()) == Counter(want)


def test_a_task_sorts_bounded_pieces(spark, monkeypatch):
    """However much text shares keys in a partition, the suffixes of little text are sorted at once."""
    whole = suffix_dedup.repeats

    def small(texts, runs):
        assert len(texts) < 60_000
        return whole(texts, runs)

    monkeypatch.setattr(suffix_dedup, "repeats", small)
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 20_000, raising=False)
    monkeypatch.setattr(suffix_dedup, "SORTED_RUNS", 500, raising=False)
    rng = np.random.default_rng(8)
    word = lambda: "".join(map(chr, rng.integers(97, 123, 9)))
    passages = [" ".join(word() for _ in range(14)) for _ in range(300)]
    rows = [(i, f"{word()} {passages[i % 300]} {word()} {passages[i * 7 % 300]} {word()}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert _found(docs) == _brute_force(docs.collect())
