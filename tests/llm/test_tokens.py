import os
import zlib

import numpy as np
from odd_documents import odd_documents

from courtside.llm import bpe, packing, token_files


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_the_library(spark, sf001):
    lib = _library("word_bpe_49k.json")
    for docs in (odd_documents(spark), bpe.read_documents(spark, sf001)):
        texts = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect())
        got = sorted((r.doc_id if r.doc_id is not None else -1, r.ids.decode(), r.decoded.decode(), r.n_tokens)
                     for r in bpe.encode_texts(docs, bpe.read_vocabulary("word_bpe_49k.json")).collect())
        want = []
        for i, text in texts:
            ids = lib.encode(text, add_special_tokens=False).ids
            want.append((i, " ".join(map(str, ids)), lib.decode(ids, skip_special_tokens=False), len(ids)))
        assert got == sorted(want)


def test_token_files_round_trip(spark, sf001, scratch):
    lib = _library("byte_bpe_50k.json")
    for k, docs in enumerate((odd_documents(spark), bpe.read_documents(spark, sf001), odd_documents(spark).limit(0))):
        files = token_files.write_token_files(docs, f"{scratch}/{k}", bpe.read_vocabulary("byte_bpe_50k.json"))
        got = [tuple(r) for r in token_files.read_token_files(spark, files).orderBy("start").collect()]
        rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
        want, start = [], 0
        for r in rows:
            ids = [*lib.encode(r.text or "", add_special_tokens=False).ids, 0]
            want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert got == want


def test_blocks_keep_outliers():
    ids = np.random.default_rng(1).integers(0, 50, 5000).astype(np.uint32)
    ids[::97] = 2**32 - 1
    raw, starts = token_files.pack_blocks(ids)
    back = np.concatenate([token_files.unpack_block(memoryview(raw)[s:]) for s in starts])
    assert (back == ids).all() and len(raw) < 5000 * 2


def test_packing_places_every_token_once(spark):
    items = spark.createDataFrame([(i, (i * 37) % 90) for i in range(500)] + [(7, 5000), (None, 3), (None, 3), (8, None)],
                                  "doc_id long, n_tokens long")
    rows = packing.pack(items, (16, 64, 128), 3).toPandas()
    assert rows.n_tokens.sum() == sum((i * 37) % 90 for i in range(500)) + 5006
    placed = rows[rows.n_tokens > 0].sort_values(["bin_id", "bin_offset"])
    for _, b in placed.groupby("bin_id"):
        assert b.bin_offset.tolist() == [0, *b.n_tokens.cumsum()[:-1]]
        assert b.bin_length.nunique() == 1
        assert b.bin_length.iloc[0] == min(c for c in (16, 64, 128) if c >= b.n_tokens.sum())
    assert rows[rows.n_tokens == 0].bin_id.isna().all()
    assert placed.n_tokens.sum() / placed.drop_duplicates("bin_id").bin_length.sum() > 0.9
    assert packing.pack(items.limit(0)).count() == 0


def test_packing_opens_long_sequences_for_items_over_half_of_the_shortest():
    sizes = [1100] * 300
    bins, offsets, ends = packing.best_fit(sizes)
    assert sum(sizes) / sum(ends) > 0.9
    assert len(set(zip(bins, offsets))) == 300
    assert all(at % 1100 == 0 and at + 1100 <= ends[b] for b, at in zip(bins, offsets))


def _textbook_best_fit(sizes, length):
    rooms, bins = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(length)
        at = min(fitting)[1] if fitting else len(rooms) - 1
        rooms[at] -= size
        bins.append(at)
    return bins


def test_packing_with_one_length_is_best_fit():
    rng = np.random.default_rng(8)
    for _ in range(200):
        sizes = sorted(rng.integers(1, 60, rng.integers(1, 80)).tolist(), reverse=True)
        bins, _, ends = packing.best_fit(sizes, (100,))
        assert bins == _textbook_best_fit(sizes, 100)
        assert set(ends) == {100}
