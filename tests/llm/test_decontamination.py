"""Tests for detecting verbatim and re-parameterised benchmark items, using synthetic questions."""

import re

from goalpost.llm import decontamination
from goalpost.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    with_words_and_template,
)
from goalpost.llm.queries import benchmark_contamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    load_texts,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_df,
    get_query_plan,
    collect_rows,
)

QUESTION_TEMPLATE = "{} walks {} to meet {}, who has only come {}. How much further has {} gone than {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "12 km", "Bob", "3.5 km", "Alice", "Bob"
)


def benchmark(spark, *items):
    return create_df(spark, "item_id long, text string", items)


def test_numbers_names_and_units_become_placeholders(spark):
    tokenized = with_words_and_template(
        documents(spark, ["Émile paid $1,200.50 for 3 Hours, a m or 2 mice. OK"])
    )
    ((words, template),) = collect_rows(tokenized, "words", "template")
    assert " ".join(words) == "émile paid 1,200.50 for 3 hours a m or 2 mice ok"
    assert (
        " ".join(template)
        == "<name> paid <number> for <number> <unit> a m or <number> mice ok"
    )


def test_only_consistent_replacements_match(spark):
    texts = {
        0: f"{generate_text(20_000, 0)}\n{BENCHMARK_ITEM} {generate_text(20, 1)}",
        1: " | ".join(BENCHMARK_ITEM.upper().split()),
        2: QUESTION_TEMPLATE.format(
            "Chidi", "7 miles", "Dana", "7 miles", "Chidi", "Dana"
        ),
        3: QUESTION_TEMPLATE.format("Bob", "12 km", "Alice", "3.5 km", "Bob", "Alice"),
        4: QUESTION_TEMPLATE.format(
            "Chidi", "7 miles", "Dana", "2 miles", "Erin", "Dana"
        ),
        5: QUESTION_TEMPLATE.format(
            "Chidi", "7 miles", "Chidi", "2 miles", "Chidi", "Chidi"
        ),
        6: QUESTION_TEMPLATE.format(
            "Chidi", "7 miles", "Dana", "2 hours", "Chidi", "Dana"
        ),
        7: "Alice walks 12 km to meet Bob, and that is all that happens in this story today.",
    }
    docs = documents(spark, texts)
    items = benchmark(spark, (9, BENCHMARK_ITEM))
    expected = [
        (doc_id, 9, 21, 1.0, n_changed)
        for doc_id, n_changed in {0: 0, 1: 0, 2: 8, 3: 4}.items()
    ]
    assert_same_rows(find_benchmark_matches(docs, items), expected)
    assert_same_rows(
        find_benchmark_matches(docs, items, broadcast_windows=15), expected
    )


def test_partial_match_requires_at_least_thirteen_tokens(spark):
    edited = generate_text(40, "item").replace(
        generate_text(20, "item"), f"{generate_text(19, 'item')} changed"
    )
    docs = documents(
        spark, [generate_text(12, "item"), generate_text(13, "item"), edited]
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, (0, generate_text(40, "item")))
    )
    assert_same_rows(matches.select("doc_id", "matched_tokens"), [(1, 13), (2, 39)])


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, generate_text(30, 0)),
        (3, None),
        (4, "?"),
        (5, "Yes"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (0, BENCHMARK_ITEM),
        (0, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, generate_text(30, 0)),
    ]
    rows += [(2, "yes!"), (3, "yes and no")]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "'x' item_id", "1 words"
    )
    flagged = flag_contamination(docs, benchmark(spark, *items))
    actual = collect_rows(flagged, "doc_id", "contaminated", "n_items", "item_id")
    assert len(actual) == len(rows) and flagged.columns.count("item_id") == 1
    assert_same_rows(
        [row for row in actual if row[1]], [*[(0, True, 2, 2)] * 2, (2, True, 1, 5)]
    )
    assert flag_contamination(docs, benchmark(spark)).where("contaminated").isEmpty()


def test_query_matches_substring_search_without_python_udfs(spark, monkeypatch):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    plans = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    items = [normalize_text(row["text"]) for row in stored("benchmark")]
    texts = {doc_id: normalize_text(text) for doc_id, text in load_texts().items()}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", "".join([*plans, get_query_plan(result)])
    )
