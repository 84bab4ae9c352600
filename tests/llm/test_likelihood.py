import itertools
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from odd_documents import odd_documents
from pyspark.sql import functions as F

from courtside.llm import lattice_lm
from courtside.llm.text import read_documents


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_and_counts(spark, sf001):
    for docs in (odd_documents(spark), read_documents(spark, sf001), odd_documents(spark).limit(0)):
        rows = docs.select("doc_id", "text").collect()
        trains = lambda i: i is None or crc32(str(i).encode()) % 7 != 2
        counts = Counter(t for r in rows if trains(r.doc_id) for t in _tokens(r.text))
        n, v = sum(counts.values()), len(counts)
        want = sorted((r.doc_id or -1, len(_tokens(r.text)), sum(t in counts for t in _tokens(r.text)), n,
                       sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in _tokens(r.text))) for r in rows)
        got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in
                     lattice_lm.score_documents(docs, ~lattice_lm.held_out(F.col("doc_id")), [b"th", b"er"]).collect())
        assert [g[:4] for g in got] == [w[:4] for w in want]
        assert np.allclose([g[4] for g in got], [w[4] for w in want])


def test_spelling_adds_up_all_segmentations():
    model = lattice_lm.PieceModel.from_pieces([b"ab", b"abc", b"ca"])
    p = dict(zip(model.hashes.tolist(), np.exp(model.log_p)))
    piece = lambda s: p.get(int(lattice_lm.range_hashes(np.frombuffer(s, np.uint8), np.array([0]), np.array([len(s)]))[0]), 0)
    words = [b"abcab", b"a", b"cabcabc"]
    want, pieces = [], 0.0
    for w in words:
        total = used = 0.0
        for cuts in itertools.product([0, 1], repeat=len(w) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(w)]
            chance = math.prod(piece(w[a:b]) for a, b in zip(at, at[1:])) * (1 - model.stop) ** (len(at) - 2) * model.stop
            total += chance
            used += chance * (len(at) - 1)
        want.append(math.log(total))
        pieces += used / total
    got, used = model.spell(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words]), True)
    assert np.allclose(got, want) and np.isclose(used.sum(), pieces)


def test_spelling_uses_long_pieces():
    short = lattice_lm.PieceModel.from_pieces([b"in"])
    for piece in ("information", "\u0438\u043d\u0444\u043e\u0440\u043c"):
        data = piece.encode()
        model = lattice_lm.PieceModel.from_pieces([data, b"in"])
        spell = lambda m: m.spell(np.frombuffer(data, np.uint8), np.array([len(data)]))[0][0]
        assert spell(model) > spell(short) + 10
        assert spell(model) >= model.log_p.max() + math.log(model.stop)


def test_model_beats_plain_spelling_on_held_out_documents(spark, sf01):
    """The add-one score gives each unknown word one slot's mass; a fair rival must still spell that word out."""
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    trained = {t for r in rows if crc32(str(r.doc_id).encode()) % 7 != 2 for t in _tokens(r.text)}
    spelt = {r.doc_id: sum(math.log10(27) * (len(t) + 1) for t in _tokens(r.text) if t and t not in trained) for r in rows}
    scores = [r for r in lattice_lm.likelihood_report(spark, sf01).collect() if r.held_out]
    assert sum(r.score for r in scores) > sum(r.base_score - spelt[r.doc_id] for r in scores)


def test_a_word_of_every_document_takes_one_entry_for_each_block(spark, scratch):
    docs = spark.range(0, 20000, 1, 2).selectExpr("id doc_id", "concat('the ', id % 50) text", "true trains", "id key")
    lattice_lm._write_blocks(docs, f"{scratch}/blocks")
    lattice_lm._write_index(spark.read.parquet(f"{scratch}/blocks"), f"{scratch}/index")
    rows = spark.read.parquet(f"{scratch}/index").collect()
    assert sum(r.tokens for r in rows) == 40000 and sum(r.types for r in rows) == 51
    assert max(sum(len(v) for v in r if isinstance(v, (bytes, bytearray))) for r in rows) < 2000
