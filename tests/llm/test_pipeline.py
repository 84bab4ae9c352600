"""The whole corpus pipeline on small tables with every oddity."""

import corpus_pipeline
from odd_documents import odd_documents


def _run(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(docs.sparkSession, folder).collect()


def test_clean_documents_survive_every_stage(spark, scratch):
    article = lambda n: "\n".join(" ".join(f"word{n}x{line}y{i}" for i in range(20)) + "." for line in range(8))
    clean = [(100 + n, article(n)) for n in range(12)]
    copies = [(200, article(0)), (201, article(1).replace("\n", "  \n")), (202, article(2) + " One more end."), (203, None)]
    added = spark.createDataFrame(clean + copies, "doc_id long, text string")
    docs = odd_documents(spark).unionByName(added, allowMissingColumns=True)
    rows = _run(docs, f"{scratch}/docs")
    kept = {r.doc_id for r in rows}
    assert kept >= {100 + n for n in range(3, 12)}
    assert len(kept & {100, 200}) == len(kept & {101, 201}) == len(kept & {102, 202}) == 1
    assert 203 not in kept


def test_an_empty_table_stays_empty(spark, scratch):
    assert _run(odd_documents(spark).limit(0), f"{scratch}/none") == []
