import hashlib
import re
from collections import Counter, defaultdict

from odd_documents import odd_documents

from courtside.llm import exact_dedup, quality_rules
from courtside.llm.text import read_documents

SPACE = r"[\x20\x09-\x0D]"


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), failed)


def test_quality_measures(spark, sf001):
    for docs in (odd_documents(spark), read_documents(spark, sf001)):
        rows = quality_rules.judged(docs).select("text", "_quality.*").collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                    r.base_failed) == _measures(r.text)
            assert not (r.base_failed and r.kept)
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_lines_are_judged_one_by_one(spark):
    prose = "\n".join(" ".join(f"w{i * j % 97}" for j in range(3, 12)) + "." for i in range(2, 14))
    noise = "Home | News | Sport | Contact\nALL OF THIS LINE IS SHOUTED\nLicensed under the Example License.\n"
    docs = spark.createDataFrame([(1, noise + prose, "x"), (2, noise * 12 + prose, "y"), (3, prose, None)],
                                 "doc_id long, text string, lines string")
    kept = {r.doc_id: r for r in quality_rules.clean_documents(docs).collect()}
    assert sorted(kept) == [1, 3]
    assert kept[1].text == kept[3].text == prose
    assert kept[1].lines == "x"


def test_most_good_documents_stay_and_most_bad_ones_go(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality_rules.quality_report(spark, sf01).join(labels, "doc_id").filter("not base_failed").collect()
    for quality, least, most in ((1, 0.99, 1), (0, 0, 0.2)):
        own = [r.kept for r in rows if r.quality == quality]
        assert least <= sum(own) / len(own) <= most, quality


def test_exact_duplicates(spark, sf001):
    for docs in (odd_documents(spark), read_documents(spark, sf001), odd_documents(spark).limit(0)):
        rows = docs.select("doc_id", "text").collect()
        groups = defaultdict(list)
        for r in rows:
            groups[re.sub(SPACE, "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        want = Counter()
        for text, ids in groups.items():
            keep = None if min(ids)[1] else min(ids)[2]
            want.update((None if i[1] else i[2], keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
        for counters in (2, exact_dedup.COUNTERS):
            got = exact_dedup.duplicate_groups(docs, counters).collect()
            assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
            assert sum(r.kept for r in got) == len(groups)
            assert exact_dedup.drop_duplicates(docs, counters).count() == len(groups)


def test_frequent_values_are_found(spark):
    df = spark.range(3000).selectExpr("case when id % 3 = 0 then 'often' else cast(id as string) end v").repartition(5)
    assert "often" in exact_dedup.frequent_values(df, "v", 8)
    assert len(exact_dedup.frequent_values(df, "v", 8)) <= 8


def test_equal_texts_with_one_id_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a   b"), (2, "ab"), (3, "c"), (3, "c")], "doc_id long, text string")
    rows = exact_dedup.drop_duplicates(docs).collect()
    assert sorted(map(tuple, rows)) == [(1, "a   b"), (3, "c")]


def test_a_long_line_may_mention_a_boilerplate_phrase(spark):
    article = "This report tells how a privacy policy is written: " + ", ".join(f"step{i} follows step{i - 1}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, article), (2, article + "\nRead our privacy policy.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()} == {1: article, 2: article}
