"""Document operations against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakewatch.llm import bpe, fingerprints, line_quality, packing, simhash_dedup, suffix_dedup
from lakewatch.llm.components import connected_components
from lakewatch.llm.line_dedup import drop_boilerplate_lines
from lakewatch.llm.quality_rules import apply_quality_rules, text_statistics
from lakewatch.llm.tables import broadcast_if_small

SCHEMA = "doc_id long, text string, source string, `__key` string, length int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(words))


def texts() -> list[str | None]:
    rng = random.Random(5)
    shared = prose(rng, 30)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(25)]
    mixed = [f"{b}\n{shared}\n{prose(rng, 9)}" for b in base[:8]]
    return [None, "", " \n ", "one", "one two", "to " * 400, "\t\x0b" + base[0], *base, *mixed,
            base[0], mixed[0], mixed[1].replace("a", "A", 1), prose(rng, 20_000)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, f"s{n % 2}", "x", 1) for n, text in enumerate(texts())]
    rows += [rows[9], (None, "no id at all", None, None, None), (9, "another text, same id", "s", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_text_statistics(documents):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                   for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    for row in text_statistics(documents).collect():
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == count(row.text)


def test_template_documents_are_rejected_and_copies_are_not(spark):
    rng = random.Random(1)
    banner = prose(rng, 60)
    copied = f"{prose(rng, 40)}\n{prose(rng, 40)}"
    rows = [(n, f"{banner}\n{prose(rng, 5)}") for n in range(30)]
    rows += [(100 + n, f"{banner}\n{prose(rng, 200)}") for n in range(5)]
    rows += [(200 + n, copied) for n in range(40)]
    judged = {r.doc_id: r for r in apply_quality_rules(
        spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string"))
        .collect()}
    assert not any(judged[n].kept for n in range(30))
    assert all(judged[n].kept and banner not in judged[n].kept_text for n in range(100, 105))
    assert all(judged[n].kept and judged[n].kept_text == copied for n in range(200, 240))


def test_template_lines_are_counted_by_distinct_documents(spark):
    rng = random.Random(6)
    menu = [prose(rng, 6) for _ in range(8)]
    copied = "\n".join([menu[0], prose(rng, 60), prose(rng, 60)])
    own = [prose(rng, 150) for _ in range(21)]
    rows = [(n, "\n".join([*menu, x]), "a") for n, x in enumerate(own)]
    rows += [(100 + n, copied, "a") for n in range(90)]
    rows += [(300 + n, "\n".join([*menu, x]), "b") for n, x in enumerate(own[:20])]
    judged = {r.doc_id: r for r in apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [judged[n].kept_text for n in range(21)] == own
    assert all(judged[n].kept and judged[n].kept_text == copied.removeprefix(menu[0] + "\n")
               for n in range(100, 190))
    assert all(judged[n].kept_text == judged[n].text for n in range(300, 320))


def test_every_repeat_of_a_template_line_counts(spark):
    rng = random.Random(7)
    banner = prose(rng, 20)
    rows = [(n, "\n".join([banner, prose(rng, 60), *[banner] * 9]), "s") for n in range(25)]
    rows += [(50 + n, f"{banner}\n{prose(rng, 60)}", "s") for n in range(5)]
    judged = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for row in judged:
        assert row.template_chars == row.text.count(banner) * len(banner)
        assert row.kept == (row.doc_id >= 50) and banner not in row.kept_text


def test_boilerplate_lines_go_by_their_share_of_the_site(spark):
    rng = random.Random(2)
    rows = [(n, "a" if n < 40 else "b", ("Menu 7\n" if n % 4 == 0 else "") + prose(rng, 9))
            for n in range(80)] + [(90, "a", None), (91, None, ""), (92, "c", "menu 3")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in drop_boilerplate_lines(table, ratio=0.2).collect()}
    assert len(got) == len(rows)
    for number, _, text in rows:
        expected = text.removeprefix("Menu 7\n") if text else text
        assert got[number].text == expected
    assert drop_boilerplate_lines(table.limit(0)).count() == 0


def test_long_menus_are_dropped_from_pages_with_one_line_of_their_own(spark):
    rng = random.Random(8)
    menu = [prose(rng, 4) for _ in range(40)]
    own = [prose(rng, 30) for _ in range(200)]
    rows = [(n, "s", "\n".join([*menu, x])) for n, x in enumerate(own)] * 2
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = drop_boilerplate_lines(table).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped_lines) for r in got) == sorted(
        [(n, x, 40) for n, x in enumerate(own)] * 2)


def test_long_arrays_are_not_broadcast(spark):
    table = spark.range(3).select("id", F.sequence(F.lit(1), F.lit(100_000)).alias("lines"))
    assert broadcast_if_small(table, "lines") is table
    short = table.limit(1)
    assert broadcast_if_small(short, "lines") is not short


def test_near_duplicates_equal_all_pairs(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    points = np.array([simhash_dedup.majority_fingerprint(r.text) for r in rows]).view(np.uint64)
    parent = np.arange(len(points))
    for n, point in enumerate(points):
        near = np.flatnonzero(np.bitwise_count(points ^ point) <= 3)
        parent = simhash_dedup._join_sets(parent, np.full(len(near), n), near)
    least = {}
    for row, group in zip(rows, parent):
        if row.doc_id is not None:
            least[group] = min(row.doc_id, least.get(group, row.doc_id))
    expected = sorted((str(r.doc_id), f"{p:016x}", str(least.get(g)))
                      for r, p, g in zip(rows, points, parent))
    got = simhash_dedup.find_near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == expected
    assert simhash_dedup.find_near_duplicates(documents.limit(0)).count() == 0


def test_one_document_of_every_group_stays(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(None, a), (None, a), (None, a.replace(" ", "  ")), (None, b), (7, b), (3, b), (3, b), (5, c), (5, d)]
    table = spark.createDataFrame([(n, x, "en", "s", len(x)) for n, x in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.near_duplicates(spark, table, "").collect()
    assert sorted((str(r.doc_id), " ".join(r.text.split())) for r in got) == sorted(
        [("None", a), ("3", b), ("5", c), ("5", d)])


def test_shards_lose_no_close_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    near = base[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) \
        ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    points = np.unique(np.concatenate([base, near])).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    links = simhash_dedup.fingerprint_links(table, 3, shard_size=40)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert all(roots[int(a)] == roots[int(b)]
               for a, b in zip(base[:300].view(np.int64), near.view(np.int64)) if a != b)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 90), (7, 7)],
                                  "a long, b long")
    got = sorted((r.node, r.root) for r in connected_components(edges).collect())
    assert got == [(n, 0) for n in range(61)] + [(90, 90), (100, 90)]


def test_block_tables_find_every_neighbour(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    points = np.concatenate([points, points[:20] ^ np.uint64(0b1011), points[:5]])
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    got = {r.fingerprint: r.near_documents for r in fingerprints.count_neighbours(table).collect()}
    for point in points:
        near = int((np.bitwise_count(points ^ point) <= 3).sum()) - 1
        assert got[int(point.view(np.int64))] == near


def test_repeated_passages_equal_a_window_by_window_search(documents):
    last = 1 << 63
    rows = documents.select("doc_id", "text").collect()
    first: dict[bytes, int] = {}
    key = lambda r: last if r.doc_id is None else r.doc_id
    for row in rows:
        data = (row.text or "").encode()
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(first.get(data[at:at + 50], last), key(row))
    expected = []
    for row in rows:
        data = (row.text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < key(row):
                gone[at:at + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        expected.append((str(row.doc_id), int(gone.sum()), runs, kept))
    got = suffix_dedup.remove_repeated_passages(documents).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.n_spans, bytes(r.kept_bytes))
                  for r in got) == sorted(expected)
    assert suffix_dedup.remove_repeated_passages(documents.limit(0)).count() == 0


def test_a_passage_of_most_documents_is_settled_before_the_shuffle(spark):
    rng = random.Random(21)
    shared = prose(rng, 40)
    texts = [f"{prose(rng, 5)} {shared} {prose(rng, 5)}" if i % 3 else shared for i in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_passages(documents).collect()}
    assert got[0].n_removed == 0
    assert all(got[i].n_removed >= len(shared) and got[i].n_spans == 1 for i in range(1, 300))
    assert all(got[i].kept_text == "" for i in range(3, 300, 3))


def test_repeats_of_one_anchor_are_found_with_few_rows_held():
    rng = random.Random(22)
    cores = {anchor: prose(rng, 30).encode()[:60] for anchor in (1, 2, 3)}
    sides = [bytes(rng.choices(b"abc", k=10)) for _ in range(6)]
    rows = [(anchor, key, key % 7, 100 * key, rng.choice(sides) + core + rng.choice(sides))
            for anchor, core in cores.items() for key in rng.sample(range(1000), 200)]
    rows.insert(250, (2, 5000, 1, 77, None))
    frame = pd.DataFrame(rows, columns=["anchor", "key", "digest", "place", "fragment"])

    def covered(shard_rows: int) -> set[tuple[int, int, int]]:
        batches = iter([frame[at:at + 30] for at in range(0, len(frame), 30)])
        found = pd.concat(suffix_dedup.search_repeats(batches, shard_rows))
        return {(r.key, r.digest, at) for r in found.itertuples()
                for at in range(r.span >> 32, r.span & 0xFFFFFFFF)}

    assert covered(40) == covered(10_000)
    assert (5000, 1, 76) in covered(40)


@pytest.mark.parametrize("letters", [1, 2, 3, 26])
def test_suffix_array(letters):
    rng = random.Random(letters)
    for _ in range(100):
        text = [rng.randrange(letters) for _ in range(rng.randint(1, 150))]
        assert suffix_dedup.suffix_array(np.array(text)).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:])


@pytest.fixture(scope="module")
def reference_ids():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_and_decodes_back(documents, reference_ids):
    encoded = bpe.encode_documents(documents, TOKENIZER, lexicon_words=50)
    for row in bpe.decode_documents(encoded, TOKENIZER).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == reference_ids(row.text)
        assert row.decoded == (row.text or "")


def test_odd_words_encode_like_the_library(reference_ids, monkeypatch):
    vocabulary = bpe.Vocabulary(TOKENIZER)
    lexicon = bpe.Lexicon(bpe.compile_lexicon(
        {w.encode(): vocabulary.merge(w) for w in (" the", "'s", " a", "re", "x")}))
    encoder = bpe.Encoder(vocabulary, lexicon, bpe.character_kinds())
    rng = random.Random(6)
    parts = ["'", "'s", "'re", "'ll", " ", "  ", "\n", " the", "é", "1", "²", "<|endoftext|>", "漢",
             "😀", "x", "　", "'v", "don't"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    for chunk in (bpe.CHUNK_CHARS, 7):
        monkeypatch.setattr(bpe, "CHUNK_CHARS", chunk)
        assert [ids.tolist() for ids in encoder.encode(odd)] == [*map(reference_ids, odd)]


def test_long_white_space_encodes_like_the_library(spark, reference_ids):
    long = [" " * 2_000_000 + "a", "b" + "\n" * 1_200_000, "x" + " \n\t" * 400_000 + " y"]
    table = spark.createDataFrame([*enumerate(long)], "doc_id long, text string")
    encoded = bpe.encode_documents(table, TOKENIZER, lexicon_words=5).collect()
    pieces = packing.cut_documents(table, TOKENIZER).orderBy("doc_id", "start").collect()
    for number, text in enumerate(long):
        expected = np.array(reference_ids(text), "<u4").tobytes()
        assert next(bytes(r.ids) for r in encoded if r.doc_id == number) == expected
        joined = b"".join(bytes(r.ids) for r in pieces if r.doc_id == number)
        assert joined == expected + np.array([packing.END_OF_DOCUMENT], "<u4").tobytes()


def test_packing_places_every_token_once(documents, reference_ids):
    cut = packing.cut_documents(documents, TOKENIZER, capacity=256)
    packed = packing.pack_pieces(cut, 256).collect()
    pieces = collections.Counter()
    for row in documents.select("doc_id", "text").collect():
        ids = [*reference_ids(row.text), packing.END_OF_DOCUMENT]
        pieces.update((row.doc_id, at, len(ids), np.array(ids[at:at + 256], "<u4").tobytes())
                      for at in range(0, len(ids), 256))
    assert pieces == collections.Counter(
        (r.doc_id, r.start, r.doc_tokens, bytes(r.ids)) for r in packed)
    assert all(len(r.ids) == 4 * r.length for r in packed)
    windows = collections.defaultdict(list)
    for row in packed:
        windows[row.sequence_id].append((row.offset, row.length))
    for places in windows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    first_fit: list[int] = []
    for length in sorted((r.length for r in packed), reverse=True):
        at = next((n for n, filled in enumerate(first_fit) if filled + length <= 256), None)
        if at is None:
            first_fit.append(length)
        else:
            first_fit[at] += length
    assert len(windows) <= len(first_fit)
    assert packing.pack_pieces(packing.cut_documents(documents.limit(0), TOKENIZER)).count() == 0


def test_windows_are_filled_as_well_as_any_choice_could():
    rng = random.Random(8)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + (length != max(counts)))}
        best = max(s for s in sums if s + max(counts) <= 60) + max(counts)
        chosen = packing.fill_window(counts, 60)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(n <= counts[length] for length, n in chosen.items())


def test_line_marginals_equal_all_labellings():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 1, 4])
    scores, moves = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    got, _ = line_quality.marginals(scores, moves, lengths)
    start = 0
    for length in lengths:
        own, total, good = scores[start:start + length], 0.0, np.zeros(length)
        for code in range(2 ** length):
            path = [code >> i & 1 for i in range(length)]
            weight = np.exp(sum(own[i, y] for i, y in enumerate(path))
                            + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total, good = total + weight, good + weight * np.array(path)
        assert np.allclose(got[start:start + length, 1], good / total)
        start += length


def test_line_quality_separates_junk_it_has_not_seen(spark):
    rng = random.Random(10)
    clean = lambda: "\n".join(prose(rng, rng.randint(8, 30)) + "." for _ in range(4))
    junk = lambda: "\n".join(" ".join(w + "***" for w in prose(rng, 12).split()) for _ in range(4))
    rows = [(n, junk() if n % 3 == 0 else clean(), int(n % 3 > 0)) for n in range(300)]
    rows += [(300, None, None), (301, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.train_on(table.select("doc_id", "text"), table.filter("doc_id < 150"))
    scored = line_quality.score_documents(table, model).filter("doc_id >= 150").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == bool(r.quality) for r in scored if r.quality is not None]
    assert sum(right) / len(right) > 0.95


def test_line_quality_without_labels_or_with_one(spark):
    table = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = table.select("doc_id", F.lit(1).alias("quality"))
    for known, rows in ((labels.limit(0), 2), (labels, 2), (labels.limit(0), 0)):
        model = line_quality.train_on(table.limit(rows), known)
        scores = [r.score for r in line_quality.score_documents(table, model).collect()]
        assert all(s > 0.5 for s in scores) if known is labels else scores == [0.5, 0.5]


def test_frequent_words_come_by_whole_counts(spark):
    text = " ".join(["a"] * 5 + ["b"] * 3 + ["c"] * 3 + ["d"] * 2)
    table = spark.createDataFrame([(text,), (None,)], "text string")
    for limit, words in ((0, []), (1, [" a"]), (2, [" a"]), (3, [" a", " b", " c"])):
        assert sorted(bpe.frequent_words(table, "text", limit)) == words


def test_tokenizers_of_another_kind_are_refused(tmp_path):
    with open(TOKENIZER, encoding="utf-8") as file:
        content = json.load(file)
    content["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "t.json").write_text(json.dumps(content), encoding="utf-8")
    with pytest.raises(ValueError, match="plain"):
        bpe.Vocabulary(str(tmp_path / "t.json"))
    content["normalizer"] = None
    content["model"]["merges"][5:7] = content["model"]["merges"][6:4:-1]
    (tmp_path / "t.json").write_text(json.dumps(content), encoding="utf-8")
    with pytest.raises(ValueError, match="order"):
        bpe.Vocabulary(str(tmp_path / "t.json"))


def test_equal_texts_have_equal_weighted_fingerprints(spark, documents):
    by_text = collections.defaultdict(set)
    for row in fingerprints.add_fingerprint(documents).collect():
        by_text[hashlib.md5((row.text or "").encode()).digest()].add(row.fingerprint)
    assert all(len(found) == 1 for found in by_text.values())


def test_cut_passages_leave_whole_characters(spark):
    rng = random.Random(13)
    shared = prose(rng, 40)
    rows = [(1, "ä" + shared, "s"), (2, "\x00\ufffd kept é" + shared + "ö also", "s"), (3, shared, "s"),
            (4, "", "s"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")})
    got = {r.doc_id: r.text for r in corpus_pipeline.suffix_dedup(spark, table, "").collect()}
    assert got == {1: "ä" + shared, 2: "\x00\ufffd kept éö also"}


def words_of(text: str | None) -> list[str]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in found]


def test_majority_fingerprints_bit_by_bit():
    for text in texts():
        words = words_of(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64)
                       if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.majority_fingerprint(text) % (1 << 64) == expected


def test_weighted_fingerprints_bit_by_bit():
    for text in texts():
        words = words_of(text)
        terms = collections.Counter(
            map(" ".join, zip(words, words[1:])) if len(words) > 1 else words)
        got = fingerprints.weighted_fingerprint(text) % (1 << 64)
        for bit in range(64):
            vote = sum((1 + math.log2(n)) * (1 if xxhash.xxh64_intdigest(term.encode()) >> bit & 1
                                             else -1) for term, n in terms.items())
            if abs(vote) > 0.01:  # closer votes hang on rounding
                assert (got >> bit & 1) == (vote > 0)
            elif not terms:
                assert not got


def test_likeness_is_the_share_of_equal_bits(spark):
    pairs = [(0, 0), (0, -1), (5, 4), (-(1 << 63), 0)]
    got = spark.createDataFrame(pairs, "a long, b long").select(
        fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [1.0, 0.0, 63 / 64, 63 / 64]


def test_dropped_lines_equal_a_count_by_hand(spark):
    rng = random.Random(14)
    lines = [f"line {chr(97 + n)}" for n in range(12)] + ["", "Row 1", "row 22", " ROW 3 "]
    rows = [(n, rng.choice(["a", "a", "b", None]),
             "\n".join(rng.choices(lines, rng.choices([9, 1, 1, 3], k=16), k=rng.randint(1, 5))))
            for n in range(120)]
    rows += rows[:30] + [(500, "a", None)]
    level = lambda line: re.sub(r"\d+", "0", line).strip(" ").lower()
    pages = collections.defaultdict(set)
    for _, host, text in rows:
        if text is not None:
            pages[host or ""].add(text)

    def stays(host, line):
        held = sum(level(line) in map(level, text.split("\n")) for text in pages[host or ""])
        return not level(line) or held < 5 or held <= 0.2 * len(pages[host or ""])

    expected = [(n, host, text and "\n".join(x for x in text.split("\n") if stays(host, x)))
                for n, host, text in rows]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = drop_boilerplate_lines(table, ratio=0.2).collect()
    assert collections.Counter((r.doc_id, r.source, r.text) for r in got) == collections.Counter(expected)
    assert any(r.n_dropped_lines for r in got) and not all(r.n_dropped_lines for r in got)
