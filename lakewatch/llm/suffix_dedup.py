"""Removal of passages that repeat across documents, by suffix arrays.

Every window of ``length`` bytes holds an anchor: a short string whose hash is
the smallest in the window. Equal windows hold equal anchors, so the surroundings
of equal anchors meet in one shard, and a window needs to be compared there only.
Anchors whose neighbourhood occurs in a single document are left out beforehand.
Of equal surroundings only the one with the smallest key has to be compared, as
the others surely repeat it. Every task settles those others before it sends its
rows, so that a passage found in a large share of all documents stays a few rows.

A shard sorts the suffixes of its surroundings by induced sorting: suffixes are
classified, the leftmost-smaller ones are sorted first, by their substrings and
then by the names of these, and the order of all others follows from them in
two scans. Neighbours in the suffix array whose common prefix reaches the window
length are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR_BYTES = 12
# A window around an anchor reaches at least this far beyond one of its ends.
REACH = (LENGTH - ANCHOR_BYTES) // 2
# Bits of the filter that tells repeated strings; it is sent to every task (32 MB).
# More strings than that let more single ones through, which costs time only.
FILTER_BITS = 28
GROUP_BITS = 8
# Bytes of surroundings that one shard sorts on average.
SHARD_BYTES = 2 << 20
# Bytes of text hashed at once; the arrays then stay in a processor's cache.
CHUNK_BYTES = 1 << 18
# Surroundings sorted before they are sent: equal ones side by side compress well.
SORTED_ROWS = 1 << 19


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array of small non-negative integers by induced sorting.

    Both scans go bucket by bucket and handle all suffixes that a bucket holds
    at the time together.
    """
    s = np.append(text.astype(np.int32) + 1, 0)
    n = len(s)
    if n < 3:
        return np.arange(n - 1)
    # A suffix is smaller than the next one if its run of equal characters leads upwards.
    ends = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    rising = np.append(s[ends[:-1]] < s[ends[:-1] + 1], True)
    small = np.repeat(rising, np.diff(ends, prepend=-1))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(s)
    tails = np.cumsum(sizes)
    heads = tails - sizes
    used = np.flatnonzero(sizes)

    def put(array: np.ndarray, at: np.ndarray, places: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets in order, upwards or downwards."""
        bucket = s[places]
        order = np.argsort(bucket.astype(np.uint16), kind="stable")
        sorted_bucket = bucket[order]
        counts = np.bincount(sorted_bucket, minlength=len(at))
        nth = np.arange(len(order)) - (np.cumsum(counts) - counts)[sorted_bucket]
        array[at[sorted_bucket] + step * nth] = places[order]
        at += step * counts

    def induce(sorted_leftmost: np.ndarray) -> np.ndarray:
        array = np.full(n, -1, np.int64)
        bucket_of = s[sorted_leftmost]
        cuts = np.searchsorted(bucket_of, np.arange(len(sizes) + 1))
        at = heads.copy()
        for c in used:
            done = heads[c]
            while done < at[c]:
                before = array[done:at[c]] - 1
                done = at[c]
                before = before[before >= 0]
                put(array, at, before[~small[before]], 1)
            put(array, at, sorted_leftmost[cuts[c]:cuts[c + 1]] - 1, 1)
        large_ends = at
        at = tails - 1
        for c in used[::-1]:
            done = tails[c] - 1
            while done > at[c]:
                before = array[at[c] + 1:done + 1][::-1] - 1
                done = at[c]
                before = before[before >= 0]
                put(array, at, before[small[before]], -1)
            before = array[heads[c]:large_ends[c]][::-1] - 1
            before = before[before >= 0]
            put(array, at, before[small[before]], -1)
        array[0] = n - 1
        return array

    first = leftmost[np.argsort(s[leftmost], kind="stable")]
    array = induce(first)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = array[is_leftmost[array]]
    # Name each leftmost-smaller substring by its rank; equal neighbours share a name.
    span = np.zeros(n, np.int64)
    span[leftmost] = np.diff(leftmost, append=n - 1)
    fresh = np.ones(len(order), bool)
    same = np.flatnonzero(span[order[1:]] == span[order[:-1]]) + 1
    step = 0
    while len(same):
        same = same[s[order[same] + step] == s[order[same - 1] + step]]
        over = span[order[same]] <= step
        fresh[same[over]] = False
        same = same[~over]
        step += 1
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(fresh)
    if not fresh.all():
        order = leftmost[_sort_names(names[leftmost])]
    return induce(order)[1:]


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string of names, doubling the sorted length until all differ."""
    rank, width = names, 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-width] = rank[width:]
        key = rank * (rank.max() + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order), np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        width *= 2
        if new.all() or width >= len(rank):
            return np.argsort(rank, kind="stable")


def reaches_previous(data: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` bytes with the one before it in the array.

    Suffixes have at least ``length`` bytes left; eight are compared at a time.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = padded[:len(data)].copy()
    for i in range(1, 8):
        words |= padded[i:len(data) + i] << np.uint64(8 * i)
    alive = np.arange(1, len(array))
    for at in [*range(0, length - 8, 8), length - 8]:
        alive = alive[words[array[alive] + at] == words[array[alive - 1] + at]]
    shared = np.zeros(len(array), bool)
    shared[alive] = True
    return shared


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: list[bytes], length: int = LENGTH,
            size: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors in the joined texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, done = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    for step in (1, 2, 4):
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * step) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        done += step
    hashes = hashes[:len(hashes) - (size - done)] * np.uint64(0xA0761D6478BD642F) \
        + hashes[size - done:]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = length - size + 1
    least = _sliding(hashes, width, np.minimum)
    # Windows over the edge of a text count for nothing.
    for edge in np.cumsum([*map(len, texts)])[:-1]:
        least[max(0, edge - length + 1):edge] = 0
    sides = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.concatenate([sides, least, sides]), width, np.maximum)
    places = np.flatnonzero((highest == hashes) & (hashes > 0))
    return hashes[places], places


def extended_hashes(texts: list[bytes], places: np.ndarray) -> np.ndarray:
    """32-bit hashes of the anchors with ``REACH`` bytes after them (row 0) or before them (1).

    A repeated window repeats at least one of the two strings. A string over the
    edge of a text gives 0.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(data) + 1, base, np.uint64)
    inverse = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((data + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    edges = np.cumsum([0, *map(len, texts)])
    owner = np.searchsorted(edges, places, side="right") - 1
    rows = []
    for salt, start in ((1, places), (2, places - REACH)):
        stop = start + ANCHOR_BYTES + REACH
        inside = (start >= edges[owner]) & (stop <= edges[owner + 1])
        a, b = np.where(inside, start, 0), np.where(inside, stop, 0)
        value = (sums[b] - sums[a]) * inverse[a] + np.uint64(salt)
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        rows.append(np.where(inside, value >> np.uint64(32), 0))
    return np.array(rows, np.uint64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Rows of a batch with their texts in bytes, a part of the batch at a time."""
    rows, texts, size = [], [], 0
    for row, text in enumerate(batch.column("text").cast(pa.binary())):
        data = text.as_py() or b""
        if len(data) >= LENGTH:
            rows.append(row)
            texts.append(data)
            size += len(data)
        if size >= CHUNK_BYTES:
            yield np.array(rows), texts
            rows, texts, size = [], [], 0
    if rows:
        yield np.array(rows), texts


def _pack(ordered: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as steps, byte by byte: the high bytes are mostly equal."""
    steps = np.diff(ordered, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.uint32)


def _repeated_anchors(documents: DataFrame) -> np.ndarray:
    """Bit filter of the extended anchors that occur in two documents or more."""
    low = FILTER_BITS - GROUP_BITS

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for rows, texts in _chunks(batch):
                places = anchors(texts)[1]
                owner = rows[np.searchsorted(np.cumsum([*map(len, texts)]), places, side="right")]
                hashes = extended_hashes(texts, places)
                parts.append(((hashes << np.uint64(32)) + owner.astype(np.uint64)).ravel())
            entries = np.sort(np.concatenate(parts))
            new = np.ones(len(entries), bool)
            new[1:] = entries[1:] != entries[:-1]
            hashes = (entries[new] >> np.uint64(32)).astype(np.uint32)
            # Two entries of a string say as much as more of them.
            left_out = hashes == 0
            left_out[2:] |= hashes[2:] == hashes[:-2]
            hashes = hashes[~left_out]
            groups = hashes >> np.uint32(32 - GROUP_BITS)
            cuts = np.searchsorted(groups, np.arange((1 << GROUP_BITS) + 1))
            yield pa.RecordBatch.from_pydict({
                "part": np.arange(1 << GROUP_BITS, dtype=np.int32),
                "hashes": [_pack(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]})

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive by part; whatever their number, only marks of a part are held."""
        part, seen, twice = None, None, None
        for batch in batches:
            for number, packed in zip(batch["part"], batch["hashes"]):
                if number != part:
                    if part is not None:
                        yield pd.DataFrame({"part": [part], "bits": [np.packbits(twice).tobytes()]})
                    part, twice = number, np.zeros(1 << low, bool)
                    seen = np.zeros(1 << (32 - GROUP_BITS), bool)
                hashes = _unpack(packed) & np.uint32(len(seen) - 1)
                again = seen[hashes]
                again[1:] |= hashes[1:] == hashes[:-1]
                twice[hashes[again] >> np.uint32(32 - FILTER_BITS)] = True
                seen[hashes] = True
        if part is not None:
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(twice).tobytes()]})

    parts = (documents.select("text").mapInArrow(emit, "part int, hashes binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInPandas(repeated, "part int, bits binary").collect())
    bits = np.zeros((1 << GROUP_BITS, 1 << (low - 3)), np.uint8)
    for part, row in parts:
        bits[part] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def _held_before(anchor: np.ndarray, fragment: pa.Array, key: np.ndarray) -> np.ndarray:
    """Whether another row has the same surrounding of the same anchor under a smaller key."""
    same = (anchor.astype(np.int64) << 32) + fragment.dictionary_encode().indices.to_numpy()
    order = np.lexsort((key, same))
    same, ordered = same[order], key[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = same[1:] != same[:-1]
    held = np.zeros(len(order), bool)
    held[order] = ordered > ordered[fresh][np.cumsum(fresh) - 1]
    return held


def _joined_spans(rows: pa.Table) -> pa.RecordBatch:
    """The places of whole surroundings as spans; those of a document that touch become one."""
    key, digest, start = (rows[name].to_numpy() for name in ("key", "digest", "place"))
    stop = start + pc.binary_length(rows["fragment"]).to_numpy()
    order = np.lexsort((start, digest, key))
    key, digest, start, stop = key[order], digest[order], start[order], stop[order]
    document = np.zeros(len(key), np.int64)
    document[1:] = np.cumsum((key[1:] != key[:-1]) | (digest[1:] != digest[:-1])) << 32
    reach = np.maximum.accumulate(document + stop)
    fresh = np.ones(len(key), bool)
    fresh[1:] = document[1:] + start[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(key)) - 1
    return pa.RecordBatch.from_pydict({
        "anchor": (key[first] ^ digest[first]).astype(np.int32), "key": key[first],
        "digest": digest[first],
        "place": (start[first] << 32) + reach[last] - document[last],
        "fragment": pa.nulls(len(first), pa.binary())})


def _settled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings left to compare, by anchor, then the spans of those that repeat another.

    The list is emptied. A span has no fragment; its place is the span, and a number
    of its document in place of an anchor spreads it over all tasks.
    """
    rows = pa.Table.from_batches(parts).combine_chunks()
    parts.clear()
    anchor = rows["anchor"].to_numpy()
    order = np.argsort(anchor, kind="stable")
    same = anchor[order[1:]] == anchor[order[:-1]]
    shared = order[np.append(same, False) | np.append(False, same)]
    some = rows.take(pa.array(shared)).combine_chunks()
    held = np.zeros(len(rows), bool)
    if len(some):
        again = _held_before(some["anchor"].to_numpy(), some["fragment"].chunk(0),
                             some["key"].to_numpy())
        held[shared] = again
        some = some.filter(pa.array(again))
    spans = _joined_spans(some) if len(some) else None
    del some
    left = rows.take(pa.array(order[~held[order]]))
    del rows
    yield from left.to_batches()
    if spans is not None:
        yield spans


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Span of every surrounding that repeats text of a smaller key.

    Equal surroundings count as one with their smallest key. Where an anchor has
    only one left, nothing else can hold its windows.
    """
    fragments, place, first = np.unique(rows["fragment"].to_numpy(), return_index=True,
                                        return_inverse=True)
    key = rows["key"].to_numpy()
    least = np.full(len(fragments), np.iinfo(np.int64).max)
    np.minimum.at(least, first, key)
    sizes = np.array([*map(len, fragments)])
    _, group, members = np.unique(rows["anchor"].to_numpy()[place], return_inverse=True,
                                  return_counts=True)
    start = np.full(len(fragments), np.iinfo(np.int64).max)
    stop = np.zeros(len(fragments), np.int64)
    varied = np.flatnonzero(members[group] > 1)
    if len(varied):
        _mark_repeats(fragments[varied], sizes[varied], least[varied], varied, start, stop)
    copied = key > least[first]
    begin = np.where(copied, 0, start[first])
    end = np.where(copied, sizes[first], stop[first])
    found = end > 0
    place = rows["place"].to_numpy(np.int64)[found]
    return pd.DataFrame({"key": key[found], "digest": rows["digest"].to_numpy()[found],
                         "span": ((place + begin[found]) << 32) + place + end[found]})


def _mark_repeats(fragments: np.ndarray, sizes: np.ndarray, least: np.ndarray, number: np.ndarray,
                  start: np.ndarray, stop: np.ndarray) -> None:
    """Sort the suffixes of different surroundings; note where each repeats a smaller key."""
    ends = np.cumsum(sizes + 1)
    data = np.frombuffer(b"\0".join(fragments) + b"\0", np.uint8)
    symbols = data.astype(np.int32) + 1
    symbols[ends - 1] = 0
    owner = np.repeat(np.arange(len(fragments)), sizes + 1)
    array = suffix_array(symbols)
    array = array[array + LENGTH < ends[owner[array]]]
    begins = np.flatnonzero(~reaches_previous(data, array, LENGTH))
    lowest = np.minimum.reduceat(least[owner[array]], begins)
    lowest = np.repeat(lowest, np.diff(begins, append=len(array)))
    later = array[lowest < least[owner[array]]]
    at = later - (ends - sizes - 1)[owner[later]]
    np.minimum.at(start, number[owner[later]], at)
    np.maximum.at(stop, number[owner[later]], at + LENGTH)


def search_repeats(batches: Iterator[pd.DataFrame],
                   shard_rows: int = SHARD_BYTES // (2 * LENGTH)) -> Iterator[pd.DataFrame]:
    """Spans of repeated text among surroundings that arrive by anchor.

    Where the surroundings of one anchor fill a shard, those that repeat another
    whole are settled at once, so that only different ones are held.
    """
    parts, held, limit = [], 0, shard_rows
    for batch in batches:
        known = batch["fragment"].isna().to_numpy()
        yield batch.loc[known, ["key", "digest", "place"]].rename(columns={"place": "span"})
        parts.append(batch[~known])
        held += len(parts[-1])
        if held < limit:
            continue
        rows = pd.concat(parts, ignore_index=True)
        tail = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
        if not tail.all():
            yield _repeats(rows[~tail])
        rows = rows[tail]
        if len(rows) >= shard_rows:
            again = _held_before(rows["anchor"].to_numpy(), pa.array(rows["fragment"], pa.binary()),
                                 rows["key"].to_numpy())
            if again.any():
                spans = _joined_spans(pa.Table.from_pandas(rows[again], preserve_index=False))
                yield spans.to_pandas()[["key", "digest", "place"]].rename(
                    columns={"place": "span"})
            rows = rows[~again]
        parts, held = [rows], len(rows)
        limit = max(shard_rows, 2 * held)
    if held:
        yield _repeats(pd.concat(parts, ignore_index=True))


def cut_spans(text: str | None, spans: list[int]) -> tuple[bytes, int]:
    """The text's bytes without the spans, and how many separate runs they form.

    A span is one number: its start in the upper 32 bits, its end in the lower ones.
    """
    data, kept, runs, at = (text or "").encode("utf-8"), [], 0, -1
    done = 0
    for start, stop in (divmod(span, 1 << 32) for span in sorted(spans)):
        if start > at:
            kept.append(data[done:start])
            runs += 1
        at = max(at, stop)
        done = at
    return b"".join(kept) + data[done:], runs


def mended(data: bytes) -> str | None:
    """The bytes as text without what a cut left of a character; None if it split none."""
    text = data.decode("utf-8", "ignore")
    return None if len(text.encode("utf-8")) == len(data) else text


def _digest(key: str, text: str) -> Column:
    """Tells rows with equal keys apart; short where a row has a key, which few others share."""
    whole = F.xxhash64(text)
    return F.when(F.col(key).isNull(), whole).otherwise(whole.bitwiseAND(F.lit(0xFFFFFF)))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Remove every byte inside a 50-byte string that a document with a smaller key holds too.

    All rows and columns stay. ``kept_bytes`` (the remaining bytes, which a cut
    inside a character can leave invalid), ``kept_text`` (the whole characters among
    them), ``n_bytes``, ``n_removed`` and ``n_spans`` are added. Strings are judged on the input and never cross
    documents. A row without a key counts as the last one; rows with equal keys
    do not affect each other. A null text has no bytes.
    """
    spark = documents.sparkSession
    last = (1 << 63) - 1
    source = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("key"),
                              _digest(key, text).alias("digest"), F.col(text).alias("text"))
    repeated = spark.sparkContext.broadcast(_repeated_anchors(source))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        parts, held = [], 0
        for batch in batches:
            for rows, texts in _chunks(batch):
                hashes, places = anchors(texts)
                extended = extended_hashes(texts, places)
                slot = (extended >> np.uint64(32 - FILTER_BITS)).astype(np.int64)
                known = (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
                after, before = known & (extended > 0)
                edges = np.cumsum([0, *map(len, texts)])
                owner = np.searchsorted(edges, places, side="right") - 1
                # Windows that start up to REACH bytes before the anchor hold the string after
                # it, earlier ones the string before it: only those of a known string can repeat.
                low = places - np.where(before, LENGTH - ANCHOR_BYTES, REACH)
                high = places + np.where(after, LENGTH, LENGTH - REACH)
                low = np.maximum(edges[owner], low)
                high = np.minimum(edges[owner + 1], high)
                found = (after | before) & (high - low >= LENGTH)
                hashes, owner, low, high = hashes[found], owner[found], low[found], high[found]
                joined = b"".join(texts)
                parts.append(pa.RecordBatch.from_pydict({
                    "anchor": (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "key": batch.column("key").take(pa.array(rows[owner])),
                    "digest": batch.column("digest").take(pa.array(rows[owner])),
                    "place": low - edges[owner],
                    "fragment": pa.array([joined[a:b] for a, b in zip(low.tolist(), high.tolist())],
                                         pa.binary())}))
                held += len(parts[-1])
                if held >= SORTED_ROWS:
                    yield from _settled(parts)
                    held = 0
        if parts:
            yield from _settled(parts)

    fragments = source.mapInArrow(
        surround, "anchor int, key long, digest long, place long, fragment binary")
    spans = (fragments.repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(search_repeats, "key long, digest long, span long")
             .groupBy("key", "digest").agg(F.collect_set("span").alias("spans")))

    @F.pandas_udf("kept binary, runs long, mended string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [cut_spans(t, [] if s is None else s.tolist()) for t, s in zip(texts, spans)]
        return pd.DataFrame([(kept, runs, mended(kept) if runs else None) for kept, runs in rows],
                            columns=["kept", "runs", "mended"])

    keyed = documents.withColumns({"__key": F.coalesce(F.col(key).cast("long"), F.lit(last)),
                                   "__digest": _digest(key, text)})
    spans = spans.select(F.col("key").alias("__key"), F.col("digest").alias("__digest"),
                         F.col("spans").alias("__spans"))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return (keyed.join(spans, ["__key", "__digest"], "left")
            .withColumn("__cut", cut(F.col(text), F.col("__spans")))
            .withColumns({"n_bytes": size, "kept_bytes": F.col("__cut.kept"),
                          "kept_text": F.coalesce("__cut.mended", F.col("__cut.kept").cast("string")),
                          "n_removed": size - F.octet_length("__cut.kept"),
                          "n_spans": F.col("__cut.runs")})
            .drop("__key", "__digest", "__spans", "__cut"))
