"""Near-duplicate documents by SimHash and vantage-point shards.

A document's fingerprint takes each of its 64 bits from the majority of its
shingle hashes. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Pairs are found without comparing everything with everything. If two
fingerprints differ in at most r bits, then their upper or their lower halves
differ in at most r // 2. Each half has its own vantage-point tree: every level
splits the fingerprints by their Hamming distance to one vantage point. By the
triangle inequality a partner can only lie beyond a boundary that is at most
r // 2 away, so only fingerprints near a boundary are also sent across it, as
queries. Every shard then compares its members exactly, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.components import connected_components
from lakewatch.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints a shard holds on average, and those sampled to place its boundaries.
SHARD_SIZE = 1024
BOUNDARY_SAMPLE = 10_000
_VOTE_ROWS = 1 << 16


def majority_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words.

    A text of fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTE_ROWS):
        votes += np.unpackbits(hashes[at:at + _VOTE_ROWS], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def _halves(points: np.ndarray, half: int) -> np.ndarray:
    return (points >> np.uint64(32)) if half else (points & np.uint64(0xFFFFFFFF))


def _shards(points: np.ndarray, half: int, vantage: np.ndarray, bounds: np.ndarray,
            radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point index, shard and role (member or query) of every copy of every point.

    Of two partners on either side of a boundary, the inner one is the query.
    """
    index = np.arange(len(points))
    shard = np.zeros(len(points), np.int64)
    member = np.ones(len(points), bool)
    part = _halves(points, half)
    for v, bound in zip(vantage, bounds):
        distance = np.bitwise_count(part[index] ^ v).astype(np.int64)
        outer = distance > bound
        shard = shard * 2 + outer
        crosses = np.where(outer, ~member & (distance - radius <= bound),
                           distance + radius > bound)
        index = np.concatenate([index, index[crosses]])
        shard = np.concatenate([shard, shard[crosses] ^ 1])
        member = np.concatenate([member, np.zeros(int(crosses.sum()), bool)])
    return index, shard, member


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair; ``parent`` names the smallest member of each set."""
    while True:
        high, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        apart = high != low
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def _links(shard: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Star-shaped links that connect the same fingerprints as all close pairs would."""
    order = np.argsort(~shard["member"].to_numpy(), kind="stable")
    points = shard["fingerprint"].to_numpy()[order].view(np.uint64)
    members = int(shard["member"].sum())
    parent = np.arange(len(points))
    rows = max(1, (1 << 21) // max(1, len(points)))
    for at in range(0, members, rows):
        close = np.bitwise_count(points[at:min(at + rows, members), None]
                                 ^ points[None, at:]) <= max_bits
        a, b = np.nonzero(close)
        parent = _join_sets(parent, a + at, b + at)
    linked = parent != np.arange(len(points))
    signed = points.view(np.int64)
    return pd.DataFrame({"a": signed[linked], "b": signed[parent[linked]]})


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in ``max_bits`` or fewer.

    Chains count: two close fingerprints are always connected, though not
    always by a link of their own. ``fingerprints`` is a stored table with one
    distinct long column ``fingerprint``.
    """
    spark = fingerprints.sparkSession
    levels = min(24, max(0, int(np.ceil(np.log2(max(1, fingerprints.count()) / shard_size)))))
    sample = [r[0] for r in fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint")
              .limit(BOUNDARY_SAMPLE).collect()]
    points = np.array(sample, np.int64).view(np.uint64)
    radius, links = max_bits // 2, None
    for half in (0, 1):
        vantage = _halves(points, half)[:levels]
        bounds = np.array([int(np.median(np.bitwise_count(_halves(points, half) ^ v)))
                           for v in vantage], np.int64)

        def place(batches: Iterator[pd.DataFrame], half=half, vantage=vantage,
                  bounds=bounds) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own = batch["fingerprint"].to_numpy()
                index, shard, member = _shards(own.view(np.uint64), half, vantage, bounds, radius)
                yield pd.DataFrame({"shard": shard, "fingerprint": own[index], "member": member})

        placed = fingerprints.mapInPandas(place, "shard long, fingerprint long, member boolean")
        found = (placed.repartition(max(1, 2 ** min(levels, 12)), "shard").groupBy("shard")
                 .applyInPandas(lambda shard: _links(shard, max_bits), "a long, b long"))
        links = found if links is None else links.union(found)
    return links if links is not None else spark.createDataFrame([], "a long, b long")


def find_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the key, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest key of the group. Documents
    without words share the fingerprint zero. Repeated rows stay; a row without
    a key belongs to its group but never names it. An empty table gives no rows.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = stored(documents.select(F.col(key).alias("id"), fingerprint(F.col(text))
                                     .alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")),
                      "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint",
                            "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(names, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
        .alias("fingerprint"), "component_id")
