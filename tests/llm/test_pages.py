"""Page operations on pages and records made up for the tests."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from lakewatch.llm import html_layouts, html_text, warc


def test_main_text_of_unseen_layouts():
    rng, exact = random.Random(77), 0
    pages = [html_layouts.compose_page(rng) for _ in range(150)]
    for page, text in zip(pages, html_text.extract_texts(html_text.trained_trees(), pages)):
        elements, blocks = html_text.parse(page)

        def is_main(owner):
            return owner < 0 or not elements[owner].side and is_main(elements[owner].parent)

        exact += text == "\n\n".join(words for owner, words in blocks if is_main(owner))
    assert exact / len(pages) > 0.9


def test_no_element_is_kept_inside_a_dropped_one():
    rng = random.Random(78)
    for _ in range(20):
        elements, _ = html_text.parse(html_layouts.compose_page(rng))
        margins = html_text.trained_trees().margin(html_text.element_features(elements))
        keep = html_text.choose(elements, margins)
        assert all(keep[e.parent] for e, kept in zip(elements, keep) if kept and e.parent >= 0)


def test_markup_is_decoded_and_space_is_levelled(spark):
    body = "A &amp; b,\n\n  <b>bold</b> text. " + "More words follow here. " * 5
    page = f"<body><nav><a href='/'>Home</a></nav><article><h1>T&eacute;</h1><p>{body}" \
           "<script>var a = '</p>'</script><p>Second one, with a comma.</article></body>"
    rows = [(1, page, "kept"), (2, None, None), (3, "", ""), (None, "<p", "x")]
    got = {r.page_id: r for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, ids string")).collect()}
    first = "A & b, bold text. " + " ".join(["More words follow here."] * 5)
    assert got[1].text == f"Té\n\n{first}\n\nSecond one, with a comma." and got[1].ids == "kept"
    assert got[2].text == got[3].text == got[None].text == ""


def test_a_head_without_end_tag_hides_no_text():
    start = "<html><head><meta charset='utf-8'><title>Title</title><script>var a;</script>\n"
    for body in ("<body><p>Some text.</p></body>", "<p>Some text.", "<b>Some</b> text.", "Some text."):
        assert [words for _, words in html_text.parse(start + body)[1]] == ["Some text."]
        assert html_text.parse(start + body)[1:] == html_text.parse(start + "</head>" + body)[1:]


def blocks_of(page: str) -> list[str]:
    return [words for _, words in html_text.parse(page)[1]]


def test_quotes_open_a_value_only_after_an_equals_sign():
    for tag in ("<p title=Bob's>", "<p title='a>b'>", '<p title = "a>b" \'>', "<p don't>", "<p a=''>",
                '<p a="x"b=y/>'):
        assert blocks_of(f"<h1>Head</h1>{tag}One.</p><p>It's \"two\".</p>") == [
            "Head", "One.", 'It\'s "two".']


def test_formulas_and_scripts_stay_inside_their_paragraph():
    formula = "<math><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></math>"
    page = f"<p>With {formula} and <svg><text>no</text></svg><script>if (a < b) '<p>'</script>more.</p>"
    assert blocks_of(page) == ["With x2 and more."]


def test_broken_pages_are_read_in_one_pass():
    start = time.monotonic()
    for part in ("<a ", "<! ", "<a b='", '<a b="c', "<b></i>", "<div>", "</p", "<!-- ", "<x =", "<"):
        html_text.parse("<p>Text.</p>" + part * (300_000 // len(part)))
    assert time.monotonic() - start < 30


def test_equal_payloads_refer_to_the_smallest_key(spark):
    long = "x" * 100
    rows = [(3, long), (1, long), (2, long), (1, long), (5, "short"), (4, "short"), (None, long)]
    got = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, html string"), "page_id",
                             "html").collect()
    assert sorted((str(r.page_id), r.refers_to) for r in got if r.refers_to) == [
        ("2", 1), ("3", 1), ("None", 1)]


def test_archives_give_back_every_record_and_capture(spark, tmp_path):
    # The payloads hold line ends and record headers on purpose.
    payloads = {"a": "one\r\n\r\ntwo", "b": "", "c": "WARC/1.1\r\nContent-Length: 3\r\n\r\n"}
    head = F.lit("HTTP/1.1 200 OK\r\n\r\n")
    table = spark.createDataFrame([*payloads.items()], "name string, payload string")
    one = lambda kind, link, of, block, what: warc.record_text(
        kind, F.concat("name", F.lit(kind)), F.lit("http://x/"), F.lit("2026-01-01T00:00:00Z"), what,
        block, concurrent_to=F.concat("name", F.lit(of)) if link else None)
    http = "application/http; msgtype=response"
    records = table.select(F.explode(F.array(
        one("response", False, "", F.concat(head, "payload"), http),
        one("request", True, "response", F.lit("GET / HTTP/1.1\r\n\r\n"), http),
        one("metadata", True, "request", F.lit("k: v\r\n"), "application/warc-fields"))))
    alone = table.limit(1).select(one("request", True, "nothing", F.lit(""), http))
    warc.write_archives(records.union(alone), str(tmp_path / "warc"), 1)
    read = warc.read_archives(spark, str(tmp_path / "warc"), "part-*")
    assert read.count() == 10
    captures = warc.assemble_captures(read).collect()
    assert {r.response.record_id[0]: bytes(r.response.payload).decode() for r in captures} == payloads
    for row in captures:
        name = row.response.record_id[0]
        assert [r.record_id for r in row.metadata] == [f"{name}metadata"]
        assert f"{name}request" in [r.record_id for r in row.requests]
