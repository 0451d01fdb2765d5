"""Detect benchmark questions in documents, even with altered numbers, names or units.

Text is tokenized into two aligned views: the lowercased words, and a template that replaces
numbers, names and units with typed placeholders. Sliding windows over both views are joined to
the benchmark's windows by hash. Hits with the same offset between a document and an item form an
alignment. A template alignment matches only if its placeholder substitutions are consistent.

All logic uses Spark SQL expressions. The corpus is only scanned; only the hits are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.llm.corpus import select_texts_with_id, join_on_doc_id, normalized_text
from goalpost.operators.rows import union_all
from goalpost.sources.scratch import materialize

MAX_BROADCAST_WINDOWS = 1_000_000

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of measure, time and currency. Matched only after a number, with an optional plural "s".
MEASUREMENT_UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile acre hectare mph kph
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre gallon pint quart cup
    ms sec second min minute h hr hour day week month year
    cent dollar euro yen usd eur gbp percent degree volt watt joule calorie kb mb gb tb
""".split()

_TOKEN_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}]++"


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: an alignment must cover ``min_tokens`` tokens or ``min_share`` of the item.

    Text shorter than ``window`` forms a single window, so such an item only matches a document
    with no other tokens. A template window needs at least ``min_words`` non-placeholder tokens.
    """

    window: int = 6
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.8


def with_words_and_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two token arrays of equal length, ``words`` and ``template``.

    Tokens are letter sequences or numbers; punctuation and currency signs are ignored. Every
    capitalized word is treated as a name, since the first word of a sentence may be one too.
    """
    joined_tokens = F.array_join(
        F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0), " "
    )
    template = F.concat(F.lit(" "), F.col("spaced"))
    for pattern, placeholder in [
        (
            rf" [0-9]\S*+ (?i:{'|'.join(MEASUREMENT_UNITS)})[sS]?(?!\S)",
            f" {NUMBER} {UNIT}",
        ),
        (r" [0-9]\S*+", f" {NUMBER}"),
        (r" \p{Lu}\p{Ll}\S*+", f" {NAME}"),
    ]:
        template = F.regexp_replace(template, pattern, placeholder)
    views = {"words": F.col("spaced"), "template": F.ltrim(template)}
    return (
        df.withColumn("spaced", joined_tokens)
        .withColumns(
            {name: F.split(F.lower(view), " ") for name, view in views.items()}
        )
        .drop("text", "spaced")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains the benchmark item.

    ``matched_tokens`` and ``coverage`` describe the best alignment. ``changed_slots`` counts its
    placeholders whose value differs from the item's, and is 0 for a verbatim copy. Rows with a
    null id or no tokens never match, and duplicate rows count once.

    Benchmark windows are broadcast sequentially in blocks of about ``broadcast_windows``, and the
    corpus is scanned once per block.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, rule))
    n_blocks = max(1, math.ceil(item_windows.count() / broadcast_windows))
    block = F.pmod(F.xxhash64("item_id", "item_start"), F.lit(n_blocks))
    doc_windows = _hash_windows(
        with_words_and_template(select_texts_with_id(docs)), rule.window
    )
    alignment_keys = ["doc_id", "item_id", "item_tokens", "is_template", "shift"]

    def find_hits(block_id: int) -> DataFrame:
        hits = doc_windows.join(
            F.broadcast(item_windows.filter(block == block_id)), "window_hash"
        )
        return hits.withColumn("shift", F.col("start") - F.col("item_start")).select(
            *alignment_keys,
            "cells",
            F.slice("words", F.col("start") + 1, rule.window).alias("values"),
        )

    aligned_cells = F.zip_with(
        "cells", "values", lambda cell, value: cell.withField("value", value)
    )
    n_matched = F.size("cells")
    n_required = F.least(
        F.lit(rule.min_tokens), F.ceil(rule.min_share * F.col("item_tokens"))
    )
    n_changed = F.size(
        F.filter("cells", lambda cell: cell["value"] != cell["original"])
    )
    match_score = F.struct(
        n_matched.cast("long").alias("matched_tokens"),
        (n_matched / F.col("item_tokens")).alias("coverage"),
        (-n_changed).cast("long").alias("changed_slots"),
    )
    return (
        union_all(materialize(find_hits(block_id)) for block_id in range(n_blocks))
        .select(*alignment_keys, F.explode(aligned_cells).alias("cell"))
        .groupBy(*alignment_keys)
        .agg(F.collect_set("cell").alias("cells"))
        .filter(
            (n_matched >= n_required)
            & (~F.col("is_template") | _has_consistent_substitutions(F.col("cells")))
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(match_score).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .withColumn("changed_slots", -F.col("changed_slots"))
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items``, and the best match.

    The best match has the most tokens, with ties broken by largest item id. It populates
    ``item_id``, ``matched_tokens`` and ``changed_slots``, which are null for clean documents. Rows
    with the same id get the same result, and rows with a null id are never flagged.
    """
    best_match = F.max(F.struct("matched_tokens", "item_id", "changed_slots"))
    doc_matches = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
        .select(
            "doc_id",
            "n_items",
            "best.item_id",
            "best.matched_tokens",
            "best.changed_slots",
        )
    )
    flagged = join_on_doc_id(
        docs.drop(*doc_matches.columns[1:]), materialize(doc_matches), "left"
    )
    return flagged.fillna(0, ["n_items"]).withColumn(
        "contaminated", F.col("n_items") > 0
    )


def _hash_windows(df: DataFrame, window_size: int) -> DataFrame:
    """Return a ``window_hash`` row per ``start`` and ``view`` (0 for words, 1 for template)."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_size, F.lit(0)))
    hashes = [
        F.xxhash64(
            F.lit(view_id),
            *[F.get(view, F.col("start") + offset) for offset in range(window_size)],
        )
        for view_id, view in enumerate(["words", "template"])
    ]
    return df.select("*", F.explode(starts).alias("start")).select(
        "*", F.posexplode(F.array(*hashes)).alias("view", "window_hash")
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build the benchmark windows, with one cell (position, template token, word) per token."""

    def build_cell(position: Column) -> Column:
        slot = F.get("template", position)
        word = F.get("words", position)
        return F.struct(
            position.alias("place"), slot.alias("slot"), word.alias("original")
        )

    items = (
        benchmark.filter(F.isnotnull("item_id"))
        .select("item_id", normalized_text())
        .distinct()
    )
    last_position = F.least(F.col("start") + rule.window, F.size("words")) - 1
    n_literals = F.size(F.filter("cells", lambda cell: ~_is_placeholder(cell)))
    return (
        _hash_windows(
            with_words_and_template(items.filter(F.col("text").rlike(_TOKEN_PATTERN))),
            rule.window,
        )
        .withColumn(
            "cells", F.transform(F.sequence(F.col("start"), last_position), build_cell)
        )
        .filter((F.col("view") == 0) | (n_literals >= rule.min_words))
        .select(
            "window_hash",
            "item_id",
            F.size("words").alias("item_tokens"),
            (F.col("view") == 1).alias("is_template"),
            F.col("start").alias("item_start"),
            "cells",
        )
    )


def _is_placeholder(cell: Column) -> Column:
    return cell["slot"].isin(NUMBER, NAME, UNIT)


def _has_consistent_substitutions(cells: Column) -> Column:
    """Check that each original value has one replacement and that distinct names stay distinct.

    Distinct numbers or units may share a replacement, since resampled values can collide by chance.
    """

    def count_distinct(structs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(structs, lambda c: F.array(*[c[f] for f in fields]))
            )
        )

    slots = F.filter(cells, _is_placeholder)
    names = F.filter(cells, lambda cell: cell["slot"] == NAME)
    has_single_replacement = count_distinct(
        slots, "original", "value"
    ) == count_distinct(slots, "original")
    return has_single_replacement & (
        count_distinct(names, "value") == count_distinct(names, "original")
    )
