import hashlib
import re
from collections import Counter

import numpy as np
from odd_documents import odd_documents

from courtside.llm import fill_in_middle
from courtside.llm.text import read_documents


def _rearranged(doc_id, text, by_character=False):
    text = text or ""
    units = list(text) if by_character else re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), out


def _more(spark):
    """Made-up texts with markers, broken markers and characters of every width."""
    texts = ["a <P> b", "x<S", "<M", "<<S<P>M>", "é" * 50, "𝔘𝔫𝔦 code 中文 é x", "<P", "S>" * 9, "word"] * 9
    return spark.createDataFrame([(i + 1000, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_forms_and_cuts(spark, sf001):
    for docs in (odd_documents(spark), _more(spark), read_documents(spark, sf001), odd_documents(spark).limit(0)):
        rows = docs.select("doc_id", "text").collect()
        for by_character in (False, True):
            got = fill_in_middle.rearrange(docs, by_character=by_character).collect()
            assert Counter(map(tuple, got)) == Counter(_rearranged(*r, by_character) for r in rows)


def test_texts_are_restored_from_output_and_form(spark, sf001):
    for docs in (odd_documents(spark), _more(spark), read_documents(spark, sf001)):
        out = fill_in_middle.rearrange(docs)
        got = out.select("doc_id", fill_in_middle.restored(out["output"], out["form"])).collect()
        assert Counter(map(tuple, got)) == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_places_convert_both_ways():
    text = "aé中𝔘b" * 7 + "plain"
    index = fill_in_middle.CharacterIndex.of(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(places).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == places.tolist()
