"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest

from lakewatch.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(rng: random.Random, letters: str, count: int) -> list[str]:
    words = ["".join(rng.choices(letters, k=rng.randint(5, 12))) for _ in range(count)]
    for word in words[:count // 2]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                  word[:at] + rng.choice(letters) + word[at + 1:]]
    return [word for word in words for _ in range(int(rng.paretovariate(0.5)) % 300 + 1)]


@pytest.mark.parametrize("letters,group_letters", [("ab", 300), ("abcé", 200_000), ("abcdefÿ", 40)])
def test_pairs_equal_a_comparison_of_all(spark, letters, group_letters):
    rng = random.Random(len(letters))
    counts = collections.Counter(made_up_words(rng, letters, 150))
    long = min(group_letters // 10, 3000)
    counts |= {"a" * long: 2, "a" * (long - 1): 3, "b" * 90: 2}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    got = sorted(map(tuple, spelling.near_words(table, group_letters).collect()))
    assert got == sorted((a, b, counts[b]) for a in counts for b in counts if one_edit(a, b))


def test_variants_forms_and_roots(spark):
    rng = random.Random(5)
    words = made_up_words(rng, "abcdé", 200)
    words += (["station"] * 1000 + ["statlon"] * 100 + ["statlom"] * 10 + ["statom"] * 3
              + ["seventy"] * 20 + ["sevently"] * 2 + ["sevenly"] * 20 + ["onlyonce", None, "", "it"])
    rng.shuffle(words)
    counts = {w: n for w, n in collections.Counter(filter(None, words)).items()
              if len(w) >= 7 and n >= 2}
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        near_counts[word] = len(near)
        if near and -near[0][0] >= 10 * n:
            forms[word] = near[0][1]
    expected = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        expected.append((word, str(forms.get(word)), root, n, near_counts[word],
                         str(counts.get(forms.get(word)))))
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = [(r.word, str(r.form), r.root, r.n, r.n_near, str(r.form_n))
           for r in spelling.group_spelling_variants(table).collect()]
    assert sorted(got) == sorted(expected)
    assert ("statlom", "statlon", "station", 10, 1, "100") in got
    assert ("sevently", "sevenly", "sevenly", 2, 2, "20") in got
    assert spelling.group_spelling_variants(table.limit(0)).count() == 0
