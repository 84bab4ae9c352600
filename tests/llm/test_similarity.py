import re
from collections import Counter

import numpy as np
from odd_documents import odd_documents

from courtside.llm import similarity_join
from courtside.llm.components import connected_components
from courtside.llm.text import read_documents


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            return root
    return root


def _brute_force(rows):
    sets = [(r.doc_id, _shingles(r.text)) for r in rows]
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i]
             if a is not None and b is not None and x and 100 * len(x & y) >= 75 * len(x | y)]
    root = _components(links, {a for a, _ in sets if a is not None})
    return Counter((a, len(x), root.get(a)) for a, x in sets)


def test_components(spark):
    edges = [(i, i + 1) for i in range(9)] + [(100, 90), (90, 95), (7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = _components(edges, {x for e in edges for x in e})
    assert got == want


def test_join_equals_brute_force(spark, sf001):
    for docs in (odd_documents(spark), read_documents(spark, sf001), odd_documents(spark).limit(0)):
        got = Counter(map(tuple, similarity_join.near_duplicates(docs).collect()))
        assert got == _brute_force(docs.select("doc_id", "text").collect())


def test_variants_that_meet_only_through_their_source(spark):
    rng = np.random.default_rng(5)
    rows, doc_id = [], 0
    for length in (6, 12, 40, 150, 600):
        for _ in range(4):
            source = [f"w{i}" for i in rng.integers(0, 10**6, length)]
            for changes in [0] + [max(1, round(length * f)) for f in (0.01, 0.02, 0.025, 0.03, 0.03, 0.03)]:
                words = list(source)
                for i in rng.integers(0, length, changes):
                    words[i] = f"x{rng.integers(10**6)}"
                rows.append((int(doc_id * 7919 % 10007), " ".join(words)))
                doc_id += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert Counter(map(tuple, similarity_join.near_duplicates(docs).collect())) == _brute_force(docs.collect())
    kept = similarity_join.drop_near_duplicates(docs).count()
    assert kept == len({c for _, _, c in _brute_force(docs.collect())})


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 333, 1000]:
        for _ in range(20):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64))
            rng.shuffle(pool)
            shared = -(-3 * size // 4)
            # The hardest similar pair: the fewest shared shingles that still suffice.
            one, two = np.sort(pool[:size]), np.sort(pool[:shared])
            marks, owner = similarity_join.signatures(np.concatenate([one, two]), np.array([0, size, size + shared]))
            assert set(marks[owner == 0]) & set(marks[owner == 1])
            spare = (size - 1) // 7
            two = np.sort(np.concatenate([pool[spare:size], pool[size:size + spare]]))
            marks, owner = similarity_join.signatures(np.concatenate([one, two]), np.array([0, size, 2 * size]))
            assert set(marks[owner == 0]) & set(marks[owner == 1])


def test_unrelated_documents_over_many_partitions(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(300)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = similarity_join.near_duplicates(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, rows)) == [(i, 16, i) for i in range(300)]
