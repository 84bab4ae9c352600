"""Packing documents into training sequences of several permitted lengths.

Each task packs its share of the documents by best fit, longest first: a document
goes into the open sequence with the least room that holds it.  When none does, a
new sequence is opened.  For every permitted length that holds the document, a
trial shows what the documents left would fill of it, and the length that costs
least for each token placed is taken.  In the end every sequence is cut down to
the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import read_documents, shuffle_partitions

#: Permitted sequence lengths in tokens.
LENGTHS = (2048, 4096, 8192, 16384)
#: Fixed cost of a sequence, in tokens.
SEQUENCE_COST = 16


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of every item, and the length of every bin; ``sizes`` must fall.

    Of bins with equal room, the one opened first takes the item.
    """
    lengths = sorted(lengths)
    left = Counter(sizes)  # items still to be placed, by size
    kinds = sorted(left)
    least = kinds[0] if kinds else 0
    rooms: list[int] = []  # of the open bins, each once, in rising order
    open_bins: dict[int, list[int]] = defaultdict(list)
    bins, offsets, used = [], [], []

    def filled(room: int) -> int:
        """Tokens that best fit puts into an empty bin."""
        start, at = room, len(kinds)
        while at := bisect_right(kinds, room, 0, at):
            at -= 1
            room -= kinds[at] * min(left[kinds[at]], room // kinds[at])
        return start - room

    for size in sizes:
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            number = heappop(open_bins[room])
            if not open_bins[room]:
                rooms.pop(at)
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: (c + SEQUENCE_COST) / filled(c))
            number = len(used)
            used.append(0)
        bins.append(number)
        offsets.append(used[number])
        used[number] += size
        room -= size
        if room >= least:
            if not open_bins[room]:
                insort(rooms, room)
            heappush(open_bins[room], number)
        left[size] -= 1
        if not left[size]:
            kinds.pop()
    return bins, offsets, [lengths[bisect_left(lengths, n)] for n in used]


def pack(items: DataFrame, lengths: Sequence[int] = LENGTHS, partitions: int | None = None) -> DataFrame:
    """Place every item (``doc_id``, ``n_tokens``) in a sequence.

    An item longer than the largest length is cut into pieces of that length and
    a rest.  Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (its first token in the document), ``n_tokens``, ``bin_id``, ``bin_offset``
    and ``bin_length``.  Items without tokens (null or 0) get one piece of
    length 0 and no bin.  Repeated rows are packed as often as they occur.
    """
    largest = max(lengths)
    partitions = partitions or shuffle_partitions(items.sparkSession)
    size = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0).cast("long")), F.lit(0).cast("long"))
    pieces = (items.select("doc_id", size.alias("total"))
              .select("doc_id", "total", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0)))).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * largest).alias("start"),
                      F.least(F.col("total") - F.col("piece") * largest, F.lit(largest)).alias("n_tokens")))
    schema = ("doc_id long, piece long, start long, n_tokens long, bin_id long, bin_offset long, bin_length long")

    def pack_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [b for b in batches if len(b)]
        if not share:
            return
        rows = pd.concat(share).sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True])
        full = rows[rows.n_tokens > 0]
        bins, offsets, ends = best_fit(full.n_tokens.tolist(), lengths)
        first = int(rows["part"].iloc[0]) << 40
        bins = pd.Series(bins, full.index, "int64")
        yield rows.assign(bin_id=pd.Series(bins + first, dtype="Int64"),
                          bin_offset=pd.Series(offsets, full.index, "Int64"),
                          bin_length=pd.Series([ends[b] for b in bins], full.index, "Int64"),
                          doc_id=rows.doc_id.astype("Int64")).drop(columns="part")

    # Equal rows (null ids, repeats) spread by their place in the scan, not by their value.
    part = F.pmod(F.xxhash64("doc_id", "piece", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())),
                  F.lit(partitions)).cast("int")
    return pieces.withColumn("part", part).repartitionById(partitions, F.col("part")).mapInPandas(pack_share, schema)


def byte_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for a byte-level model: the text's UTF-8 bytes and one end token."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("n_tokens"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training sequences of a byte-level model."""
    return pack(byte_tokens(read_documents(spark, folder)))
