"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into full windows and a remainder. The remainders are packed
by minimum bin slack: for each window, a subset-sum search over the remaining
lengths finds the multiset that fills it closest to its capacity. Lengths are
fewer than the capacity, so the search needs only a histogram of them; one
multiset then serves as many windows as its lengths allow. Tasks place the
pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.bpe import SLICE_ROWS, Vocabulary, worker_vocabulary
from lakewatch.llm.tables import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Pieces that one task ranks together.
RANK_GROUP = 50_000


def cut_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``capacity`` tokens.

    Returns a stored table: ``piece`` (a number of its own), the key, ``start``,
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Every
    document ends with ``end_id``, so a null or empty text still is one token.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                yield cut_slice(vocabulary, batch.slice(at, SLICE_ROWS))

    def cut_slice(vocabulary: Vocabulary, rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = [np.append(vocabulary.encode(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
               for value in rows.column("text")]
        lengths = np.array([len(i) for i in ids], np.int64)
        parts = -(-lengths // capacity)
        row = np.repeat(np.arange(len(ids)), parts)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
        return pa.RecordBatch.from_pydict({
            "key": rows.column("key").take(pa.array(row)), "start": start,
            "length": np.minimum(capacity, lengths[row] - start), "doc_tokens": lengths[row],
            "ids": pa.array([ids[r][s:s + capacity].tobytes() for r, s in zip(row, start)],
                            pa.binary())})

    pieces = source.mapInArrow(
        cut, f"key {kind}, start long, length long, doc_tokens long, ids binary")
    return stored(pieces.select(F.monotonically_increasing_id().alias("piece"),
                                F.col("key").alias(key), "start", "length", "doc_tokens", "ids"),
                  "pieces")


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Counts of the lengths that together come closest to ``capacity``.

    The longest piece is always in, so that it cannot be left for last. Sums
    reached so far are bits of one number per step; the steps are then walked
    back to recover the counts.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & within
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Where the pieces of each length go, by rank, and the number of windows.

    A row says that from rank ``first`` on, ``per_window`` pieces of ``length``
    go to each window from number ``window`` on, starting at ``offset``.
    """
    counts, used, window, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        chosen = fill_window(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, window, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        window += times
    return pd.DataFrame(rows, columns=["length", "first", "per_window", "window", "offset"],
                        dtype="int64").sort_values(["length", "first"]), window


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` has a unique ``piece`` and a ``length`` of at most ``capacity``;
    other columns stay. A full piece is a sequence of its own.
    """
    short = pieces.filter(F.col("length") < capacity).select("piece", "length")
    histogram = {r[0]: r[1] for r in short.groupBy("length").count().collect()}
    plan, windows = plan_windows(histogram, capacity)
    # Common lengths are ranked in groups, whose sizes are added up afterwards.
    groups = sum(histogram.values()) // RANK_GROUP + 1
    grouped = short.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("piece")) - 1
    ranked = grouped.withColumn("rank", rank).join(sizes, ["length", "group"]).select(
        "piece", "length", (F.col("rank") + F.col("skipped")).alias("rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = plan.iloc[np.searchsorted(start, (length << 48) + rank, side="right") - 1]
            nth = rank - row["first"].to_numpy()
            each = row["per_window"].to_numpy()
            yield pd.DataFrame({"piece": batch["piece"].to_numpy(),
                                "sequence_id": row["window"].to_numpy() + nth // each,
                                "offset": row["offset"].to_numpy() + nth % each * length})

    placed = ranked.mapInPandas(place, "piece long, sequence_id long, offset long")
    full = pieces.filter(F.col("length") == capacity).withColumns({
        "sequence_id": F.col("piece") + windows, "offset": F.lit(0).cast("long")})
    packed = pieces.filter(F.col("length") < capacity).join(placed, "piece")
    return full.unionByName(packed)
