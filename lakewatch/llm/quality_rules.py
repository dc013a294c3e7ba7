"""Quality rules from text statistics and cross-document line frequency.

Lines are hashed after normalisation and counted over the distinct documents of
their host, so that exact copies of a page do not make its prose a template.
Lines above the limit are taken out of the text, and a document that loses most
of itself that way is rejected: it was mostly template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.lines import distinct_lines, line_frequencies, normalised_hash
from lakewatch.llm.tables import broadcast_if_small, stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A template line stands in over this many distinct documents of its host.
MAX_LINE_DOCUMENTS = 20
# A document is depleted when less than this share of its characters is left.
MIN_KEPT_SHARE = 0.5


def _bind(value: Column, use) -> Column:
    """Evaluate ``value`` once and pass it on, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# Low bits of a packed window key that hold the window's position; the others are hash bits.
POSITION_BITS = 24


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first ones included.

    Windows are first sorted as plain longs, hash bits above the position, which
    is many times faster than sorting texts. Equal windows are neighbours there;
    only those go on to an exact comparison of their words. The covered words
    then follow from the gaps between positions.
    """
    low = (1 << POSITION_BITS) - 1
    high = F.lit((1 << 63) - 1 - low)

    def packed(w):
        keys = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
                           .bitwiseAND(high).bitwiseOR(i))
        return F.sort_array(F.slice(keys, 1, F.size(w) - 2))

    def candidates(w):
        alike = _bind(packed(w), lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda x, y: F.when(x.bitwiseXOR(y) <= low, F.array(x, y))))
        near = F.array_distinct(F.flatten(F.array_compact(alike)))
        position = F.transform(near, lambda x: x.bitwiseAND(F.lit(low)).cast("int"))
        return F.when(F.size(w) <= low, position).otherwise(F.sequence(F.lit(0), F.size(w) - 3))

    def repeated(w):
        windows = F.sort_array(F.transform(candidates(w), lambda i: F.struct(
            F.struct(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("w"), i.alias("i"))))
        twice = _bind(windows, lambda s: F.filter(
            s, lambda x, i: (x["w"] == F.get(s, i + 1)["w"]) | (x["w"] == F.get(s, i - 1)["w"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(p):
        gaps = F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        _bind(words, lambda w: _bind(repeated(w), covered)))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts and ``base_failed``.

    A null or empty text has no words, so all its counts are zero and it fails.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    spoken = F.filter(F.split(body, "\n"), lambda x: x.rlike(has_word))
    words = documents.withColumn("__words", F.array_remove(F.split(body, SPACE), ""))
    counted = words.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(body)
                      - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": _bind(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")),
    }).drop("__words")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def apply_quality_rules(documents: DataFrame, host: str = "source", text: str = "text",
                        max_line_documents: int = MAX_LINE_DOCUMENTS,
                        min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Judge every document; all input rows and columns are kept.

    Adds the text statistics, ``template_chars`` (characters in lines above the
    limit), ``kept`` and ``kept_text`` (the text without those lines). Input
    columns with one of these names are replaced. Rows without a host form one
    host; repeated rows get equal results; an empty table gives an empty result.
    """
    keys = ["__text_key", "__row_key"]
    keyed = documents.withColumns({
        "__text_key": F.xxhash64(text), "__row_key": F.xxhash64(F.col(host), F.length(text))})
    lines = distinct_lines(keyed.withColumn("__host", F.coalesce(F.col(host), F.lit(""))),
                           "__host", text, keys)
    frequent = line_frequencies(lines, keys).filter(
        F.col("documents") > max_line_documents).select("host", "line")
    frequent = broadcast_if_small(stored(frequent, "frequent-lines"))
    template = (lines.join(frequent, ["host", "line"])
                .groupBy(*keys).agg(F.collect_set("line").alias("__lines")))
    judged = text_statistics(keyed, text).withColumn("__length", F.length(text)).join(
        template, keys, "left")
    kept_lines = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains(
        "__lines", normalised_hash(x)))
    judged = judged.withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept_lines))
    # Every repeat of a template line counts; the line breaks do not.
    removed = F.length(F.translate(text, "\n", "")) - F.length(F.array_join("__kept", ""))
    return judged.withColumns({
        "template_chars": F.coalesce(removed, F.lit(0)).cast("long"),
        "kept_text": F.coalesce(F.array_join("__kept", "\n"), F.col(text)),
    }).withColumn("kept", ~F.col("base_failed") & (
        F.col("template_chars") <= (1 - min_kept_share) * F.col("__length"))).drop(
        *keys, "__length", "__lines", "__kept")
