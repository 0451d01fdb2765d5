"""The area dimension: each area's code, abbreviation, name and region."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from goalpost.sources.reports import create_report_df

AREA_COLUMNS = ("area_code", "area", "area_name", "region")

# Default areas: Brazil's 27 federative units, keyed by their official two-digit code.
BRAZILIAN_AREAS = (
    ("11", "RO", "Rondonia", "Norte"),
    ("12", "AC", "Acre", "Norte"),
    ("13", "AM", "Amazonas", "Norte"),
    ("14", "RR", "Roraima", "Norte"),
    ("15", "PA", "Para", "Norte"),
    ("16", "AP", "Amapa", "Norte"),
    ("17", "TO", "Tocantins", "Norte"),
    ("21", "MA", "Maranhao", "Nordeste"),
    ("22", "PI", "Piaui", "Nordeste"),
    ("23", "CE", "Ceara", "Nordeste"),
    ("24", "RN", "Rio Grande do Norte", "Nordeste"),
    ("25", "PB", "Paraiba", "Nordeste"),
    ("26", "PE", "Pernambuco", "Nordeste"),
    ("27", "AL", "Alagoas", "Nordeste"),
    ("28", "SE", "Sergipe", "Nordeste"),
    ("29", "BA", "Bahia", "Nordeste"),
    ("31", "MG", "Minas Gerais", "Sudeste"),
    ("32", "ES", "Espirito Santo", "Sudeste"),
    ("33", "RJ", "Rio de Janeiro", "Sudeste"),
    ("35", "SP", "Sao Paulo", "Sudeste"),
    ("41", "PR", "Parana", "Sul"),
    ("42", "SC", "Santa Catarina", "Sul"),
    ("43", "RS", "Rio Grande do Sul", "Sul"),
    ("50", "MS", "Mato Grosso do Sul", "Centro-Oeste"),
    ("51", "MT", "Mato Grosso", "Centro-Oeste"),
    ("52", "GO", "Goias", "Centro-Oeste"),
    ("53", "DF", "Distrito Federal", "Centro-Oeste"),
)


def build_area_dimension(
    spark: SparkSession, rows: Iterable[Sequence[str]] = BRAZILIAN_AREAS
) -> DataFrame:
    """Build the area dimension from (code, abbreviation, name, region) rows with unique codes.

    Jobs also accept any other DataFrame with the same four columns.
    """
    schema = ", ".join(f"{name} string" for name in AREA_COLUMNS)
    return create_report_df(
        spark, [dict(zip(AREA_COLUMNS, row)) for row in rows], schema
    )


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read the area dimension from Parquet and rename the source columns to ``AREA_COLUMNS``."""
    source_schema = "codigo_uf string, sigla_uf string, nome_uf string, regiao string"
    return spark.read.schema(source_schema).parquet(path).toDF(*AREA_COLUMNS)
