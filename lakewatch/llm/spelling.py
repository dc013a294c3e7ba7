"""Spelling variants: words of a corpus that are one edit apart.

Two words one edit apart agree, before or after the edit, on half of what they
share. Words therefore meet in groups of an equal beginning or ending, and a group
with too many letters is divided again by half of what is still open. Within a
group the words are a sorted list. Each word walks down the list with the banded
rows of its edit matrix: rows of the beginning that a list word shares with the one
before it are used again, and once a shared beginning is more than one edit away,
all words with that beginning are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import stored

MIN_LETTERS = 7
MIN_COUNT = 2
# A variant's form is at least so many times as frequent.
FORM_FACTOR = 10
# Letters a group may have before it is divided. It decides memory, not results.
GROUP_LETTERS = 200_000


def _one_edit_apart(letters: np.ndarray, length: np.ndarray, group: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words one edit apart within their group.

    ``letters`` has a row per word, padded with zeros; rows are sorted by group and
    word. All words walk at once, each with its own place and depth in the list.
    """
    count, width = letters.shape
    own = np.arange(count)
    equal = (letters[1:] == letters[:-1]) & (letters[1:] > 0)
    shared = np.zeros(count + 1, np.int64)
    shared[1:count] = np.logical_and.accumulate(equal, axis=1).sum(axis=1)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    shared[starts] = 0
    end = np.repeat(np.r_[starts[1:], count], np.diff(np.r_[starts, count]))
    # passed[i, d]: the next word that doesn't share its first d letters with word i.
    passed = np.where(shared[1:, None] < np.arange(width + 1), own[:, None] + 1, count)
    passed = np.minimum.accumulate(passed[::-1], axis=0)[::-1]
    padded = np.pad(letters, ((0, 0), (1, 2)))
    # Edits from a list word's first d letters to the own first d - 1, d and d + 1; 2 is too many.
    short, even, long = (np.full((count, width + 1), n, np.int8) for n in (1, 0, 1))
    short[:, 0] = 2
    at, depth = own + 1, shared[1:].copy()
    found_a, found_b = [], []
    walking = np.flatnonzero(at < end)
    while len(walking):
        place, deep = at[walking], depth[walking]
        whole = deep == length[place]
        if whole.any():
            word, other, d = walking[whole], place[whole], deep[whole]
            more = length[word] - d
            edits = np.select([more == -1, more == 0, more == 1],
                              [short[word, d], even[word, d], long[word, d]], 2)
            found_a.append(word[edits == 1])
            found_b.append(other[edits == 1])
            at[word] = other + 1
            depth[word] = shared[other + 1]
        word, other, d = walking[~whole], place[~whole], deep[~whole]
        letter = letters[other, d]
        a, b, c = short[word, d], even[word, d], long[word, d]
        new_a = np.minimum(b + 1, a + (letter != padded[word, d]))
        new_b = np.minimum(np.minimum(c, new_a) + 1, b + (letter != padded[word, d + 1]))
        new_c = np.minimum(new_b + 1, c + (letter != padded[word, d + 2]))
        short[word, d + 1] = np.minimum(new_a, 2)
        even[word, d + 1] = np.minimum(new_b, 2)
        long[word, d + 1] = np.minimum(new_c, 2)
        apart = np.minimum(np.minimum(new_a, new_b), new_c) > 1
        after = np.where(apart, passed[other, d + 1 - ~apart], other)
        at[word] = after
        depth[word] = np.where(apart, shared[after], d + 1)
        walking = walking[at[walking] < end[walking]]
    if not found_a:
        return own[:0], own[:0]
    return np.concatenate(found_a), np.concatenate(found_b)


def _near_words(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Both directions of all pairs one edit apart in whole groups, sorted by size, key and word."""
    rows = rows[rows.duplicated("key", keep=False)]
    # Words of very different lengths don't share one padded table.
    for _, part in rows.groupby(np.frexp(rows["size"])[1]):
        words = part["word"].to_numpy(str)
        width = words.dtype.itemsize // 4
        letters = words.view(np.uint32).reshape(len(words), width)
        a, b = _one_edit_apart(letters, (letters > 0).sum(axis=1), part["key"].to_numpy())
        n = part["n"].to_numpy()
        yield pd.DataFrame({"word": np.concatenate([words[a], words[b]]),
                            "near": np.concatenate([words[b], words[a]]),
                            "near_n": np.concatenate([n[b], n[a]])})


def _search(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest = None
    for rows in groups:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = rows["key"] == rows["key"].iloc[-1]
        rest = rows[last]
        yield from _near_words(rows[~last])
    if rest is not None:
        yield from _near_words(rest)


def _halved(entries: DataFrame) -> DataFrame:
    """Each entry twice: with half of its open letters fixed at its beginning or at its ending."""
    half = F.ceil((F.col("size") - 1 - F.col("head") - F.col("tail")) / 2).cast("int")
    return (entries.withColumn("half", half)
            .select("word", "n", "size", F.explode(F.array(
                F.struct((F.col("head") + F.col("half")).alias("head"), "tail"),
                F.struct("head", (F.col("tail") + F.col("half")).alias("tail")))).alias("fixed"))
            .select("word", "n", "size", "fixed.*")
            .withColumn("key", F.xxhash64(
                "size", "head", "tail", F.substring("word", F.lit(1), F.col("head")),
                F.substring("word", F.char_length("word") - F.col("tail") + 1, F.col("tail")))))


def near_words(words: DataFrame, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words one edit apart, in both directions.

    ``words`` is a stored table of distinct words ``word`` with their counts ``n``.
    """
    # The longer word of a pair is as long as the word itself or one letter longer.
    size = F.char_length("word")
    waiting = _halved(words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"),
                                   F.lit(0).alias("head"), F.lit(0).alias("tail")))
    groups = None
    while True:
        crowded = stored(waiting.filter("size - 1 > head + tail").groupBy("key")
                         .agg(F.sum(F.col("size").cast("long")).alias("letters"))
                         .filter(F.col("letters") > group_letters).select("key"), "crowded-groups")
        last = crowded.isEmpty()
        ready = waiting if last else waiting.join(crowded, "key", "left_anti")
        ready = ready.select("size", "key", "word", "n")
        groups = ready if groups is None else groups.union(ready)
        if last:
            break
        waiting = stored(_halved(waiting.join(crowded, "key", "left_semi")), "divided-groups")
    return (groups.repartition("key").sortWithinPartitions("size", "key", "word")
            .mapInPandas(_search, "word string, near string, near_n long").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms.

    Counts grow tenfold along a chain, so that it is short; each round doubles the
    steps taken.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(steps.join(onward, "root", "left"), "spelling-roots")
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return steps


def group_spelling_variants(words: DataFrame, word: str = "word", min_letters: int = MIN_LETTERS,
                            min_count: int = MIN_COUNT,
                            form_factor: int = FORM_FACTOR) -> DataFrame:
    """Link rare words to the frequent word that they are a variant of.

    ``words`` has one row per occurrence. Words that are shorter or rarer than the
    limits are left out, null ones too. Returns per distinct word its count ``n``,
    the number ``n_near`` of words one inserted, deleted or replaced letter away,
    its ``form`` (the most frequent of them, the first in letter order among equals,
    if at least ``form_factor`` times as frequent) with the count ``form_n``, and
    ``root``, where following the forms ends. An empty table gives no rows.
    """
    counted = stored(words.select(F.col(word).alias("word"))
                     .filter(F.char_length("word") >= min_letters)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                   best.alias("best"))
    frequent = -F.col("best.rank") >= F.col("n") * form_factor
    linked = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _roots(linked.filter("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
