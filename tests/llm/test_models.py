import numpy as np
from odd_documents import odd_documents

from courtside.llm import language, line_quality


def test_ngrams_stay_inside_their_text():
    together, offsets = language.ngrams(["abc", "", "é", "ab"])
    for i, text in enumerate(["abc", "", "é", "ab"]):
        alone, _ = language.ngrams([text])
        assert together[offsets[i]:offsets[i + 1]].tolist() == alone.tolist()
        assert len(alone) == sum(max(0, len(text) - n + 1) for n in language.ORDERS)


def test_language_of_held_out_documents(spark, sf01):
    rows = language.language_report(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 1000
    own = [r for r in rows if r.held_out and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in own) / len(own) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = language.train(docs)
    got = language.identify(docs, model).collect()
    assert len(got) == docs.count() and {r.lang_pred for r in got} == {"en", "und"}
    assert model.predict(["½ ² 12 _", "½ a"])[0] == ["und", "en"]
    assert language.identify(docs, language.train(docs.limit(0))).select("lang_pred").distinct().collect() == [("und",)]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    unary, change, lines = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 4, 4, 5, 7])
    odds, _, _ = line_quality.marginals(unary, lines, change)
    for a, b in zip(lines, lines[1:]):
        n, mass = b - a, np.zeros((b - a, 2))
        for code in range(2**n if n else 0):
            y = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(unary[a + i] * y[i] for i in range(n)) + sum(change[p, q] for p, q in zip(y, y[1:])))
            for i in range(n):
                mass[i, y[i]] += weight
        assert np.allclose(odds[a:b], np.log(mass[:, 1] / mass[:, 0]))


def test_quality_of_held_out_documents(spark, sf01):
    rows = line_quality.line_quality_report(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    own = [r for r in rows if r.held_out]
    assert sum(r.predicted == r.quality for r in own) / len(own) > 0.9


def test_quality_of_odd_rows(spark, sf001):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(17)] + [(3, None), (None, 1)], "doc_id long, quality int")
    for model in (line_quality.train(docs, labels), line_quality.train(docs, labels.limit(0))):
        got = line_quality.score(docs, model).collect()
        assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert line_quality.score(docs.limit(0), model).count() == 0
