"""SimHash fingerprints of weighted terms and a search by permuted block tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 3
# Blocks of a fingerprint that form the key of one table.
KEY_BLOCKS = 2
TERM_WORDS = 2
_VOTE_ROWS = 1 << 15


def weighted_fingerprint(text: str | None) -> int:
    """Signed 64-bit fingerprint of a text's terms; 0 without words.

    A term is a pair of neighbouring words (one word alone is its own term). It
    votes for or against each bit with a weight that grows with the logarithm of
    its count, so that a phrase repeated all over a text does not decide alone.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    terms = map(b" ".join, zip(*(words[i:] for i in range(min(TERM_WORDS, len(words))))))
    digest = xxhash.xxh64_digest
    hashes, counts = np.unique(np.frombuffer(b"".join([digest(t) for t in terms]), ">u8"),
                               return_counts=True)
    weights = (1 + np.log2(counts)).astype(np.float32)
    votes = np.zeros(64, np.float64)
    for at in range(0, len(hashes), _VOTE_ROWS):
        bits = np.unpackbits(hashes[at:at + _VOTE_ROWS].view(np.uint8).reshape(-1, 8), axis=1)
        part = weights[at:at + _VOTE_ROWS]
        votes += 2 * (part @ bits.astype(np.float32)).astype(np.float64) - part.sum(dtype=float)
    return int(np.packbits(votes > 0).view(">i8")[0])


def add_fingerprint(documents: DataFrame, text: str = "text",
                    output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a column of the output's name is replaced."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([weighted_fingerprint(t) for t in texts], dtype="int64")

    return documents.withColumn(output, fingerprints(F.col(text)))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def _tables(radius: int, key_blocks: int) -> list[np.uint64]:
    """One bit mask per table: every choice of ``key_blocks`` out of the blocks.

    With ``radius + key_blocks`` blocks, fingerprints within the radius agree on
    at least ``key_blocks`` whole blocks, so some table holds them under one key.
    """
    edges = np.linspace(0, 64, radius + key_blocks + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [np.uint64(sum(chosen)) for chosen in combinations(blocks, key_blocks)]


def _count_near(rows: pd.DataFrame, masks: list[np.uint64], radius: int) -> pd.DataFrame:
    """Neighbours of each fingerprint among rows sorted by table and key.

    A pair that meets in several tables counts in the first of them only.
    """
    table = rows["table"].to_numpy()
    points = rows["fingerprint"].to_numpy().view(np.uint64)
    keys = rows["key"].to_numpy()
    documents = rows["documents"].to_numpy()
    near = np.zeros(len(rows), np.int64)
    left, step = np.arange(len(rows)), 0
    while len(left):
        step += 1
        left = left[left + step < len(rows)]
        left = left[(keys[left] == keys[left + step]) & (table[left] == table[left + step])]
        apart = points[left] ^ points[left + step]
        close = np.bitwise_count(apart) <= radius
        first = np.full(int(close.sum()), len(masks))
        for number in range(len(masks) - 1, -1, -1):
            first[(apart[close] & masks[number]) == 0] = number
        a = left[close][first == table[left[close]]]
        near[a] += documents[a + step]
        near[a + step] += documents[a]
    found = near > 0
    return pd.DataFrame({"fingerprint": points[found].view(np.int64), "near": near[found]})


def count_neighbours(fingerprints: DataFrame, radius: int = RADIUS,
                     key_blocks: int = KEY_BLOCKS) -> DataFrame:
    """Per distinct fingerprint, the documents whose fingerprint lies within ``radius`` bits.

    ``fingerprints`` has one row per document and a long column ``fingerprint``.
    ``near_documents`` leaves out the document itself and counts others with an
    equal fingerprint. Every fingerprint is entered once into each block table,
    and only fingerprints under one key are compared; counts, not pairs, leave a
    task.
    """
    masks = _tables(radius, key_blocks)
    distinct = fingerprints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    signed = [int(m.astype(np.int64)) for m in masks]
    entries = distinct.select("fingerprint", "documents", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("table", "key"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["table"] == rows["table"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            rest = rows[last]
            yield _count_near(rows[~last], masks, radius)
        if rest is not None:
            yield _count_near(rest, masks, radius)

    near = (entries.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInPandas(count, "fingerprint long, near long")
            .groupBy("fingerprint").agg(F.sum("near").alias("near")))
    return distinct.join(near, "fingerprint", "left").select(
        "fingerprint", (F.coalesce("near", F.lit(0)) + F.col("documents") - 1)
        .alias("near_documents"))
