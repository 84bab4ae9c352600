import re

import numpy as np
from odd_documents import odd_documents

from courtside.llm import mixing


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Cap and share out again, source by source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {s: 0.0 for s in names if not sizes[s]}
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        open_weight = sum(weight[s] for s in names if s not in capped)
        target = {s: capped[s] if s in capped else rest * weight[s] / open_weight for s in names}
        above = [s for s in names if s not in capped and target[s] > most * sizes[s]]
        if not above:
            return target
        capped |= {s: float(most * sizes[s]) for s in above}


def _check(docs, near):
    rows = mixing.copies(docs).collect()
    texts = docs.select("doc_id", "source", "text").collect()
    words = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in texts]
    key = lambda r: (str(r[0]), str(r[1]), r[2])
    assert sorted(((r.doc_id, r.source, r.size) for r in rows), key=key) == sorted(words, key=key)
    sizes = {s: sum(n for _, x, n in words if x == s) for s in {x for _, x, _ in words}}
    want = _targets(sizes) if sizes else {}
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert abs(r.copies - r.target / max(1, r.source_size)) <= 1
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= near * want[s] for s in sizes), (taken, want)
    return {(r.doc_id, r.source, r.size): r.copies for r in rows}


def test_mixture_of_the_corpus(spark, sf001, sf01):
    for folder, near in ((sf001, 0.15), (sf01, 0.03)):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        assert _check(docs, near) == _check(docs.repartition(7), near)


def test_a_small_source_with_a_large_weight_stops_at_three_copies(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "a" if i < 10 else "b" if i < 400 else None if i < 900 else "c", "w " * int(rng.integers(1, 200))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = _check(docs, 0.01)
    assert {n for (_, source, _), n in got.items() if source == "a"} == {3}


def test_mixture_of_odd_rows(spark):
    _check(odd_documents(spark), 1.0)
    assert mixing.copies(odd_documents(spark).limit(0)).count() == 0
    empty = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert sorted((r.size, r.target, r.copies) for r in mixing.copies(empty).collect()) == [(0, 0.0, 0)] * 2
