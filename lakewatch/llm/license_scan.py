"""Licence names and licence texts in documents, found by token automata.

A template's markup says which wording may be missing and which words may be
replaced; all other wording must match word by word. Templates are compiled into
one automaton over words. Its combined states are worked out when a text first
reaches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.license_templates import NAMES, TEMPLATES

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
# Most words that a replaceable region without bounds of its own takes.
REPLACED_WORDS = 50
# Bytes looked through at once for words that can begin a match.
BLOCK_BYTES = 1 << 20
CACHED_STATES = 100_000
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of digits, letters and all characters beyond ASCII."""
    return WORD.findall(text.encode().lower())


def _replacements(markup: str) -> tuple[int, int] | list[list[bytes]]:
    """What a replaceable region takes: from so many to so many words, or one of some wordings."""
    pattern = re.search(r'match="([^"]*)"', markup)
    pattern = pattern[1] if pattern else ".+"
    if pattern in (".+", ".*"):
        return int(pattern == ".+"), REPLACED_WORDS
    if bounds := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
        return int(bounds[1]), int(bounds[2])
    if re.search(r"[\\\[\](){}*+?^$]", pattern):
        raise ValueError(f"unsupported pattern in a template: {pattern}")
    return [words_of(choice) for choice in pattern.split("|")]


def _has_fixed_wordings(markup: str) -> bool:
    return markup.startswith("var") and isinstance(_replacements(markup), list)


class Automaton:
    """All templates as one automaton that reads a text word by word.

    Optional and replaceable regions at either end of a template are left out,
    because a match may stand anywhere in a text.
    """

    def __init__(self, templates: Sequence[str]):
        self._words: list[dict[bytes, int]] = [{}]  # state reached from a state by a word
        self._any: list[int | None] = [None]  # state reached by whatever word
        self._free: list[list[int]] = [[]]  # states reached without a word
        self._accepts: dict[int, int] = {}
        self.fixed_words = []
        for number, template in enumerate(templates):
            end, fixed = self._compile(template)
            self._accepts[end] = number
            self.fixed_words.append(fixed)
        self._forget()
        first = self._closed([0])
        starts = {word for state in first for word in self._words[state]}
        self.starts = np.unique([int.from_bytes(word[:4], "little") for word in starts]
                                ).astype(np.uint32)

    def _state(self) -> int:
        self._words.append({})
        self._any.append(None)
        self._free.append([])
        return len(self._words) - 1

    def _follow(self, state: int, words: list[bytes]) -> int:
        for word in words:
            following = self._state()
            self._words[state][word] = following
            state = following
        return state

    def _branch(self, state: int) -> int:
        """A fresh state reached without a word, so that branches cannot overwrite each other."""
        following = self._state()
        self._free[state].append(following)
        return following

    def _compile(self, template: str) -> tuple[int, int]:
        """Add a template; its accepting state and the number of its mandatory words."""
        parts = MARKUP.split(template)
        depth, mandatory = 0, []
        for place, part in enumerate(parts):
            if place % 2 and part in ("beginOptional", "endOptional"):
                depth += 1 if part == "beginOptional" else -1
            elif depth == 0 and (_has_fixed_wordings(part) if place % 2 else words_of(part)):
                mandatory.append(place)
            if depth < 0:
                raise ValueError("an optional region ends before it begins")
        if depth or not mandatory:
            raise ValueError("a template needs mandatory wording and closed optional regions")
        state, opened = self._branch(0), []
        for place in range(mandatory[0], mandatory[-1] + 1):
            part = parts[place]
            if place % 2 == 0:
                state = self._follow(state, words_of(part))
            elif part == "beginOptional":
                opened.append(state)
                state = self._branch(state)
            elif part == "endOptional":
                state = self._branch(state)
                self._free[opened.pop()].append(state)
            elif part.startswith("var"):
                state = self._replaceable(state, _replacements(part))
            else:
                raise ValueError(f"unknown markup in a template: {part}")
        return state, sum(len(words_of(parts[place])) for place in mandatory if place % 2 == 0)

    def _replaceable(self, state: int, takes: tuple[int, int] | list[list[bytes]]) -> int:
        end = self._state()
        if isinstance(takes, list):
            for choice in takes:
                self._free[self._follow(self._branch(state), choice)].append(end)
            return end
        least, most = takes
        state = self._branch(state)
        for taken in range(most + 1):
            if taken >= least:
                self._free[state].append(end)
            if taken < most:
                self._any[state] = following = self._state()
                state = following
        return end

    def _closed(self, states: Sequence[int]) -> frozenset[int]:
        """The states and all that they reach without a word."""
        found, waiting = set(states), list(states)
        while waiting:
            for state in self._free[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return frozenset(found)

    def _forget(self) -> None:
        self._known: dict[frozenset[int], int] = {}
        self._sets: list[frozenset[int]] = []
        self._steps: list[dict[bytes, int]] = []
        self._found: list[tuple[int, ...]] = []
        self._combined(self._closed([0]))

    def _combined(self, states: frozenset[int]) -> int:
        if states not in self._known:
            self._known[states] = len(self._sets)
            self._sets.append(states)
            self._steps.append({})
            self._found.append(tuple(sorted(self._accepts[s] for s in states if s in self._accepts)))
        return self._known[states]

    def _step(self, number: int, word: bytes) -> int:
        """The combined state after ``word``; -1 if no template goes on."""
        states = self._sets[number]
        by_word = {self._words[s][word] for s in states if word in self._words[s]}
        key = word if by_word else b""  # all words that no template names lead on alike
        if key not in self._steps[number]:
            to = by_word | {self._any[s] for s in states if self._any[s] is not None}
            self._steps[number][key] = self._combined(self._closed([*to])) if to else -1
        return self._steps[number][key]

    def accepted(self, text: bytes, at: int) -> set[int]:
        """Templates that match from the word at byte ``at`` of a lower-cased text on."""
        if len(self._sets) > CACHED_STATES:
            self._forget()
        state, found = 0, set()
        for match in WORD.finditer(text, at):
            following = self._steps[state].get(match[0])
            state = self._step(state, match[0]) if following is None else following
            if state < 0:
                break
            found.update(self._found[state])
        return found

    def scan(self, text: str | None) -> tuple[int, dict[int, tuple[int, int, int]]]:
        """Number of words, and for each template found its places, first and last word."""
        data = b" " + (text or "").encode().lower() + b"    "
        view = np.frombuffer(data, np.uint8)
        count, found = 0, {}
        for low in range(1, len(data) - 4, BLOCK_BYTES):
            block = view[low - 1:min(low + BLOCK_BYTES, len(data) - 4) + 3]
            inside = _IS_WORD[block]
            starts = np.flatnonzero(inside[1:-3] & ~inside[:-4]) + 1
            # The first four letters of each word as one number, as in the list of first words.
            letters, going = block[starts].astype(np.uint32), np.ones(len(starts), bool)
            for n in (1, 2, 3):
                going &= inside[starts + n]
                letters |= np.where(going, block[starts + n], 0).astype(np.uint32) << np.uint32(8 * n)
            for place in np.flatnonzero(np.isin(letters, self.starts)).tolist():
                for number in self.accepted(data, low - 1 + int(starts[place])):
                    places, first, _ = found.get(number, (0, count + place, 0))
                    found[number] = places + 1, first, count + place
            count += len(starts)
        return count, found


def scan_licenses(documents: DataFrame, text: str = "text", names: dict[str, str] = NAMES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add ``n_words`` and ``licenses``: what a text says about its licence.

    ``licenses`` has one entry per name or template found: its ``label``, whether
    only a name was found (``is_name``), the words that had to match
    (``fixed_words``), the number of ``places`` and the first and last word at which
    one begins, from 0. All rows and other columns stay; columns of the new names
    are replaced. A null or empty text has no words and no licences.
    """
    labels = [*names.values(), *(label for label, _ in templates)]
    wordings = [*names, *(template for _, template in templates)]
    Automaton(wordings)  # a faulty template fails here, not in a task

    @F.arrow_udf("struct<n_words: bigint, licenses: array<struct<label: string, is_name: boolean, "
                 "fixed_words: int, places: bigint, first_word: bigint, last_word: bigint>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(wordings)
        entry = pa.struct([("label", pa.string()), ("is_name", pa.bool_()),
                           ("fixed_words", pa.int32()), ("places", pa.int64()),
                           ("first_word", pa.int64()), ("last_word", pa.int64())])
        for batch in batches:
            counts, licenses = [], []
            for value in batch:
                count, found = automaton.scan(value.as_py())
                counts.append(count)
                licenses.append([(labels[n], n < len(names), automaton.fixed_words[n], *found[n])
                                 for n in sorted(found)])
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(licenses, pa.list_(entry))],
                ["n_words", "licenses"])

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_words", "licenses")]
    scanned = documents.select(*kept, scan(F.col(text)).alias("__scan"))
    return scanned.select(*kept, "__scan.n_words", "__scan.licenses")
