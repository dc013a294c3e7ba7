"""Byte-pair encoding through a transducer of frequent words, and decoding.

The frequent words of the corpus are compiled into a minimal acyclic
transducer: words share their beginnings and their endings, and the numbers
summed along a word's path give its place in a list of token id sequences. The
transducer is one flat array that Spark hands to every executor as a file; the
workers there map it into memory and share its pages. Whole batches walk it at
once. Words it does not hold are merged pair by pair, so the ids never depend on
which words are frequent.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakewatch.llm.tables import stored

# Most words the transducer holds. It decides speed and driver memory, not results.
LEXICON_WORDS = 1 << 16
# Characters encoded at once; longer texts are cut where a word ends for certain.
CHUNK_CHARS = 1 << 20
CACHED_WORDS = 1 << 16
# Texts that are Python objects at one time.
SLICE_ROWS = 500
WORDS = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that long is too much for the pair merger's splitter.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)
OTHER, LETTER, NUMBER, SPACE = range(4)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, special tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        kind = content["pre_tokenizer"] or {}
        if (content["model"]["type"] != "BPE" or content["normalizer"]
                or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_of = _byte_symbols()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): number
                 for token, number in content["model"]["vocab"].items()
                 if token not in self.special}
        self.tokens = {number: token for token, number in ranks.items()}
        self.tokens |= {number: text.encode() for text, number in self.special.items()}
        self._ranks, self._path = ranks, path
        # Pairs are merged in the order of their tokens' ids, so the file must list them like that.
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        merged = [content["model"]["vocab"]["".join(pair)] for pair in pairs]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError(f"{path} merges pairs in another order than that of its ids")

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """The pair merger, which only encoding needs."""
        return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=self._ranks,
                                 special_tokens=self.special)

    @cached_property
    def library(self) -> Tokenizer:
        """The slower encoder that any run of white space is short enough for."""
        return Tokenizer.from_file(self._path)

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, by merging its pairs in order of rank."""
        if len(word) >= LONG_SPACE and word.isspace():
            return self.library.encode(word, add_special_tokens=False).ids
        return self.merger.encode_ordinary(word)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the names of special tokens become those tokens."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merger.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def worker_vocabulary(path: str) -> Vocabulary:
    """This worker's copy of a tokenizer file, kept from task to task."""
    return Vocabulary(path)


def character_kinds() -> np.ndarray:
    """Kind of every code point, as the tokenizer's own splitter sees it."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        run = "".join(map(chr, range(low, high)))
        for _, (start, end) in split(run):
            # A run's first character can be a space joined to it, so it is judged alone.
            for a, b in ((start, start + 1), (start + 1, end)):
                if a < b:
                    c = run[a]
                    kind = next((k for k, probe in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                                 if len(split(probe + c + probe)) == 1), SPACE)
                    kinds[low + a:low + b] = kind
    return kinds


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """The minimal transducer of ``words`` and their token ids, as one flat array.

    Words enter in sorted order; once a branch can grow no more, its states are
    replaced by equal ones that exist already, which shares all common endings.
    """
    ordered = sorted(words)
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            key = (accepts, tuple(edges))
            if key not in registry:
                registry[key] = len(states)
                states.append((accepts, edges))
            path[-1][1][-1] = (path[-1][1][-1][0], registry[key])

    previous = b""
    for word in ordered:
        shared = len(os.path.commonprefix([previous, word]))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    states.append((path[0][0], path[0][1]))

    used = sorted({byte for _, edges in states for byte, _ in edges})
    symbol = np.zeros(256, np.int32)
    symbol[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    following = np.full((len(states) + 1, width), len(states), np.int32)
    skipped = np.zeros((len(states) + 1, width), np.int32)
    below = np.zeros(len(states) + 1, np.int64)
    for number, (accepts, edges) in enumerate(states):  # ends come before what leads to them
        total = int(accepts)
        for byte, to in edges:
            following[number, symbol[byte]] = to
            skipped[number, symbol[byte]] = total
            total += below[to]
        below[number] = total
    accepting = np.array([s[0] for s in states] + [False], np.int32)
    ids = [words[w] for w in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.array([i for word in ids for i in word])
    head = np.array([len(states), width, len(ordered), len(flat)])
    return np.concatenate([head, symbol, accepting, following.ravel(), skipped.ravel(), ends,
                           flat]).astype(np.int32)


class Lexicon:
    """A compiled transducer, read in place from its array."""

    def __init__(self, array: np.ndarray):
        states, width, words, ids = map(int, array[:4])
        sizes = [256, states + 1, (states + 1) * width, (states + 1) * width, words + 1, ids]
        parts = np.split(array[4:], np.cumsum(sizes)[:-1])
        self.symbol, self.accepting, self.following, self.skipped, self.ends, self.ids = parts
        self.start, self.dead, self.width = states - 1, states, width

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Number of the word at each place of ``data``; -1 if the lexicon lacks it."""
        state = np.full(len(start), self.start, np.int64)
        number = np.zeros(len(start), np.int64)
        alive, step = np.arange(len(start)), 0
        while len(alive := alive[length[alive] > step]):
            edge = state[alive] * self.width + self.symbol[data[start[alive] + step]]
            number[alive] += self.skipped[edge]
            state[alive] = to = self.following[edge]
            alive = alive[to != self.dead]
            step += 1
        return np.where(self.accepting[state] > 0, number, -1)


class Encoder:
    """Encodes texts with a lexicon, a vocabulary and a cache of merged words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, kinds: np.ndarray):
        self.vocabulary, self.lexicon, self.kinds = vocabulary, lexicon, kinds
        self.cache: dict[bytes, list[int]] = {}
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")

    def _word_starts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mark where words start; ``first`` marks the first character of each text."""
        kind = self.kinds[points]
        run = first.copy()
        run[1:] |= kind[1:] != kind[:-1]
        starts = run.copy()
        # The last white space before a word goes its own way: a blank joins the word.
        after = np.flatnonzero(run[1:] & ~first[1:] & (kind[:-1] == SPACE)) + 1
        starts[after - 1] = True
        starts[after[points[after - 1] == 32]] = False
        # English contractions end after one or two letters.
        quote = np.flatnonzero((points == 39) & starts)
        padded = np.concatenate([points, np.zeros(2, points.dtype)])
        fresh = np.concatenate([first, np.ones(2, bool)])
        one = np.isin(padded[quote + 1], [ord(c) for c in "stmd"]) & ~fresh[quote + 1]
        two = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (padded[quote + 1] == ord(a)) & (padded[quote + 2] == ord(b))
        two &= ~fresh[quote + 1] & ~fresh[quote + 2]
        starts[quote[one | two] + 1] = False
        ends = np.concatenate([quote[one] + 2, quote[two] + 3])
        starts[ends[ends < len(points)]] = True
        return starts

    def _encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        joined = "".join(pieces)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in pieces]
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.cumsum([0, *map(len, pieces)])
        first = np.zeros(len(points), bool)
        first[edges[:-1][edges[:-1] < len(points)]] = True
        starts = np.flatnonzero(self._word_starts(points, first))
        widths = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        raw = joined.encode("utf-8")
        begin = offsets[starts]
        length = np.diff(begin, append=len(raw))
        found = self.lexicon.find(np.frombuffer(raw, np.uint8), begin, length)
        ends = self.lexicon.ends
        place, count = ends[found].astype(np.int64), (ends[found + 1] - ends[found]).astype(np.int64)
        extra: list[int] = []
        missing = np.flatnonzero(found < 0)
        for word, a, n in zip(missing.tolist(), begin[missing].tolist(), length[missing].tolist()):
            key = raw[a:a + n]
            ids = self.cache.get(key)
            if ids is None:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                ids = self.cache[key] = self.vocabulary.merge(key.decode("utf-8"))
            place[word], count[word] = len(self.lexicon.ids) + len(extra), len(ids)
            extra += ids
        pool = np.concatenate([self.lexicon.ids, np.array(extra, np.int32)]).astype(np.uint32)
        total = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.repeat(place - total[:-1], count) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, edges)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _cut(self, text: str) -> Iterator[str | int]:
        """Pieces that encode independently; a special token comes as its id."""
        at = 0
        for match in [*self.special.finditer(text), None]:
            end = match.start() if match else len(text)
            while end - at > CHUNK_CHARS:
                word_end = re.compile(r"\S(?= \S)").search(text, at + CHUNK_CHARS, end)
                if not word_end:
                    break
                yield text[at:word_end.end()]
                at = word_end.end()
            yield text[at:end]
            if match:
                yield self.vocabulary.special[match[0]]
                at = match.end()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of every text."""
        waiting: list[list] = []
        size = 0
        for text in texts:
            waiting.append([*self._cut(text)])
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self._flush(waiting)
                waiting, size = [], 0
        yield from self._flush(waiting)

    def _flush(self, waiting: list[list]) -> Iterator[np.ndarray]:
        if sum(len(p) for parts in waiting for p in parts if isinstance(p, str)) <= 2 * CHUNK_CHARS:
            done = iter(self._encode_pieces([p for parts in waiting for p in parts
                                             if isinstance(p, str)]))
        else:
            done = (self._encode_pieces([p])[0] for parts in waiting for p in parts
                    if isinstance(p, str))
        for parts in waiting:
            yield np.concatenate([next(done) if isinstance(p, str) else np.array([p], np.uint32)
                                  for p in parts])


def frequent_words(documents: DataFrame, text: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, at most ``limit``.

    A histogram of the counts tells from which count on words fit in, so that only
    those come to the driver. Of words with one count, all are taken or none.
    """
    words = documents.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORDS), F.lit(0)))
                             .alias("word"))
    counted = stored(words.groupBy("word").count().filter("count > 1"), "word-counts")
    least, taken = None, 0
    for count, size in sorted(map(tuple, counted.groupBy("count").agg(
            F.count(F.lit(1)).alias("size")).collect()), reverse=True):
        taken += size
        if taken > limit:
            break
        least = count
    return [] if least is None else [
        r[0] for r in counted.filter(F.col("count") >= least).select("word").collect()]


_loaded: dict[str, Encoder] = {}


def _encoder(path: str, name: str) -> Encoder:
    """This worker's encoder, with the transducer mapped from the executor's file."""
    if name not in _loaded:
        _loaded.clear()
        array = np.load(SparkFiles.get(name), mmap_mode="r")
        kinds, lexicon = array[:0x110000 // 4].view(np.uint8), array[0x110000 // 4:]
        _loaded[name] = Encoder(Vocabulary(path), Lexicon(lexicon), kinds)
    return _loaded[name]


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of all batches, a few rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS).to_pylist()


def encode_documents(documents: DataFrame, tokenizer: str, text: str = "text",
                     lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add ``ids``: the token ids of a text column as little-endian unsigned 32-bit integers.

    ``tokenizer`` is a byte-level BPE file that every executor can read. The ids
    are those the file's own library gives without added special tokens. All
    rows and other columns stay; a null or empty text has no ids.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(tokenizer)
    words = {w.encode(): vocabulary.merge(w)
             for w in frequent_words(documents, text, lexicon_words)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, np.concatenate([character_kinds().view(np.int32), compile_lexicon(words)]))
    spark.sparkContext.addFile(path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer, name)
        for texts in _slices(batches):
            yield pa.array([ids.astype("<u4").tobytes()
                            for ids in encoder.encode([t or "" for t in texts])], pa.binary())

    return documents.withColumn("ids", encode(F.col(text)))


def decode_documents(documents: DataFrame, tokenizer: str, ids: str = "ids",
                     output: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for, special tokens included.

    Bytes that form no valid character, as at a cut inside one, become U+FFFD.
    """
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _loaded.clear()  # a worker that encoded before needs the memory now
        tokens = Vocabulary(tokenizer).tokens
        table = [tokens.get(n, b"") for n in range(max(tokens) + 1)]
        for rows in _slices(batches):
            yield pa.array([b"".join(map(table.__getitem__, np.frombuffer(b or b"", "<u4")
                                         .tolist())).decode("utf-8", "replace")
                            for b in rows], pa.string())

    return documents.withColumn(output, decode(F.col(ids)))
