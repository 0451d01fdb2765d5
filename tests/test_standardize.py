"""Tests for standardizing raw string-typed tables into silver tables."""

from goalpost.operators.integrate import integrate
from goalpost.operators.standardize import standardize_table, unmapped_codes
from goalpost.vocabulary import ENTITY_LEVEL, ENTITY_RESULT, ENTITY_TARGET
from tests.support import assert_same_rows, create_df, collect_rows


def test_rules_apply_to_existing_columns_and_other_columns_pass_through(spark):
    schema = (
        "_file string, `note.1` string, taxa_alfabetizacao string, id_municipio string"
    )
    raw_df = create_df(spark, schema, [("a.csv", " NA ", "50", " 123 ")])
    standardized_df = standardize_table(raw_df, ENTITY_RESULT)
    assert standardized_df.columns == ["entity_id", "note.1", "observed_rate", "_file"]
    assert collect_rows(standardized_df) == [("0000123", " NA ", 50.0, "a.csv")]
    assert "reference_rate" in standardize_table(raw_df, ENTITY_TARGET).columns


def test_segments_map_by_exact_match_and_unmapped_values_are_reported(spark):
    raw_segments = [
        " 3\xa0",
        "Pública",
        "0",
        "municipal",
        " municipal",
        "3.0",
        "NA",
        None,
    ]
    raw_df = create_df(spark, "rede string", [(segment,) for segment in raw_segments])
    assert collect_rows(standardize_table(raw_df, ENTITY_RESULT)) == [
        (3, "municipal"),
        (5, "public"),
        (0, "unidentified"),
        *[(-1, "unknown")] * 5,
    ]
    assert_same_rows(unmapped_codes(raw_df), [("municipal", 2), ("3.0", 1), (None, 2)])


def test_integrate_flags_orphans_matches_null_keys_and_fans_out_duplicates(spark):
    key_schema = "year bigint, entity_id string, segment_code bigint"
    results = [(2024, entity, 3, 60.0) for entity in ("orphan", "blank", "twice", None)]
    targets = [
        ("blank", None),
        ("twice", 50.0),
        ("twice", 70.0),
        (None, 60.0),
        ("no result", 1.0),
    ]
    integrated_df = integrate(
        create_df(
            spark,
            f"{key_schema}, observed_rate double",
            [*results, (2024, "twice", 2, 60.0)],
        ),
        create_df(
            spark,
            f"{key_schema}, target_2024 double",
            [(2024, e, 3, t) for e, t in targets],
        ),
        ENTITY_LEVEL,
    )
    assert_same_rows(
        integrated_df.select("entity_id", "has_target", "status"),
        [
            ("orphan", False, "no_target"),
            ("blank", True, "year_target_missing"),
            ("twice", True, "met"),
            ("twice", True, "below"),
            (None, True, "met"),
        ],
    )
