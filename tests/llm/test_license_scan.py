"""Licence scans against regular expressions, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from lakewatch.llm import license_scan, queries
from lakewatch.llm.license_templates import NAMES, TEMPLATES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def original(template: str) -> str:
    """The wording a template was made from."""
    return re.sub(r'<<var;name="[^"]*";original="([^"]*)"[^>]*>>', r"\1",
                  re.sub(r"<<(begin|end)Optional>>", "", template))


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_every_template_accepts_its_own_wording_and_no_changed_one():
    automaton = license_scan.Automaton([template for _, template in TEMPLATES])
    for number, (_, template) in enumerate(TEMPLATES):
        text = "préface " + original(template).replace("\n", " \t") + " end"
        assert number in automaton.scan(text)[1]
        words = original(template).split()
        if len(words) > 30:
            words[12] = words[12] + "x"
            assert number not in automaton.scan(" ".join(words))[1]


def test_optional_and_replaceable_regions_equal_a_regular_expression():
    template = ('a <<beginOptional>>b <<beginOptional>>c<<endOptional>> d<<endOptional>> '
                '<<var;name="x";original="e";match=".{1,3}">> a <<var;name="y";match="b c|d">>')
    pattern = re.compile(r"(?<!\S)a( b( c)? d)?( \S+){1,3} a( b c| d)(?!\S)")
    automaton = license_scan.Automaton([template])
    rng = random.Random(1)
    for _ in range(3000):
        words = rng.choices("abcdx", k=rng.randint(0, 12))
        text = " ".join(words)
        starts = [n for n in range(len(words)) if pattern.match(text, 2 * n)]
        count, found = automaton.scan(text)
        assert count == len(words)
        assert found == ({0: (len(starts), starts[0], starts[-1])} if starts else {})


def test_scan_of_blocks_equals_scan_of_the_whole(monkeypatch):
    text = "MIT license, mit-License; éMIT License CC BY CC BY-SA 4.0 MIT" * 3
    automaton = license_scan.Automaton([*NAMES, *(t for _, t in TEMPLATES)])
    whole = automaton.scan(text)
    for size in range(1, 20):
        monkeypatch.setattr(license_scan, "BLOCK_BYTES", size)
        assert automaton.scan(text) == whole


@pytest.mark.parametrize("template", [
    "", "<<beginOptional>>a<<endOptional>>", "a <<beginOptional>>b", "a <<endOptional>> b",
    'a <<var;match="[ab]+">> b', "a <<other>> b"])
def test_faulty_templates_are_refused(template):
    with pytest.raises(ValueError):
        license_scan.Automaton([template])


def test_documents_equal_a_word_by_word_search(spark, tmp_path):
    rng = random.Random(2)
    parts = ["GNU General Public License", "apache", "License,", "CC BY", "CC", "by", "MIT license",
             "mit", "ÀPACHE license", "\n", "(MIT)", "version 3", "Version 2.0", "x" * 9, "²"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(150)]
    texts += [None, "", "--", "mit license " * 200_000, original(TEMPLATES[-2][1])]
    rows = [(n, text, 1) for n, text in enumerate(texts)] + [(None, "CC BY", 1), (0, "cc by", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for number, text, _ in rows:
        words = re.findall(WORD, lowered(text or ""))
        hits = [(at, label) for name, label in NAMES.items()
                for at in range(len(words)) if words[at] == name.split()[0]
                and words[at:at + len(name.split())] == name.split()]
        expected.append((str(number), len(words), len(hits), str(min(hits)[0] if hits else None),
                         str(max(hits)[0] if hits else None), ",".join(sorted({h[1] for h in hits}))))
    got = queries.document_licenses(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, str(r.first_word), str(r.last_word),
                   r.base_labels) for r in got) == sorted(expected)
    for row in got:
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
    assert next(r.labels for r in got if r.doc_id == len(texts) - 1) == "mit"
    empty = license_scan.scan_licenses(table.limit(0))
    assert empty.count() == 0 and sorted(empty.columns) == ["doc_id", "licenses", "n_words", "text"]
