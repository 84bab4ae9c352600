import re
from collections import defaultdict
from itertools import permutations

from odd_documents import odd_documents

from courtside.llm import filter_audit


def _failures(rows):
    found = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = r.doc_id is not None and any(
            o.doc_id is not None and o.doc_id < r.doc_id and (o.text or "") == text for o in rows)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search("[#$%&*|]", text)), copy)
        found.append({f for f, fail in zip("ABCDE", fails) if fail})
    return found


def _replayed(rows, labels):
    """Every order applied to every document, one step after the other."""
    good, toxic = ({r.doc_id for r in labels if r[c] == 1 and r.doc_id is not None} for c in ("quality", "toxic"))
    parts = defaultdict(list)
    for r, fails in zip(rows, _failures(rows)):
        parts[r.source or ""].append((fails, r.doc_id in good, r.doc_id in toxic))
    result, shapley = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(gone)
                result[part, order, step] = (len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                                             sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in result.items()}


def _check(docs, labels):
    rows = filter_audit.order_effects(filter_audit.failure_combinations(docs, labels)).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in rows}
    assert len(got) == len(rows)
    assert got == _replayed(docs.select("doc_id", "source", "text").collect(), labels.collect())


def test_effects_equal_a_replay_of_every_order(spark, sf001, odd):
    for folder in (sf001, odd):
        _check(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def test_effects_on_odd_rows(spark):
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    _check(odd_documents(spark), labels)
    _check(odd_documents(spark).limit(0), labels.limit(0))
