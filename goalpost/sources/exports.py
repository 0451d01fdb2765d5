"""Readers for the directory of Parquet exports used by the predefined queries.

Each table is stored at ``<folder>/<name>.parquet``, as a single file or a directory of files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from goalpost.sources.areas import read_areas
from goalpost.sources.lake import Lake, Tables
from goalpost.sources.topic import Topic, stream_in_order, stream_parquet
from goalpost.vocabulary import EVENT_FIELDS

RESULT_FILE_SCHEMA = "file_name string, delivered_at timestamp, csv_text string"
UPDATE_SCHEMA = """
    arrival_no bigint, evento_id string, publicado_em timestamp, tipo string, ano bigint,
    id_municipio string, rede_codigo bigint, taxa_alfabetizacao double, media_portugues double,
    origem string, ingerido_em timestamp
"""
_UPDATE_COLUMN_MAPPING = {**EVENT_FIELDS, "ingerido_em": "arrived_at"}


@dataclass(frozen=True)
class Exports:
    """Reader for the exported tables in one directory."""

    spark: SparkSession
    folder: str

    def raw_tables(self) -> Tables:
        """Return the raw, string-typed result and target tables, keyed by source name."""
        return Tables(lambda name: self.spark.read.parquet(self._path(f"raw_{name}")))

    def areas(self) -> DataFrame:
        """Read the area dimension. For a lake, use the version from the latest mart build."""
        areas_table = Lake(self.spark, self.folder).areas()
        if areas_table.exists():
            return areas_table.read()
        return read_areas(self.spark, self._path("area_dim"))

    def result_files(self) -> DataFrame:
        """Read the redelivered CSV files of entity results, one row per file."""
        return self._read("result_files", RESULT_FILE_SCHEMA)

    def topic(self) -> Topic:
        """Return the event topic, which has one row per line."""
        return Topic(self.spark, self._path("topic_lines"), file_format="parquet")

    def updates(self) -> DataFrame:
        """Read the accepted update events, with columns renamed to English."""
        return self._read("landed_updates", UPDATE_SCHEMA).withColumnsRenamed(
            _UPDATE_COLUMN_MAPPING
        )

    def update_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read ``updates`` as a stream, oldest files first."""
        path = self._path("landed_updates")
        stream_df = stream_parquet(self.spark, path, UPDATE_SCHEMA, files_per_batch)
        return stream_df.withColumnsRenamed(_UPDATE_COLUMN_MAPPING)

    def updates_in_arrival_order(self) -> DataFrame:
        """Stream the existing ``updates`` in arrival order, regardless of file layout."""
        path = self._path("landed_updates")
        stream_df = stream_in_order(self.spark, path, UPDATE_SCHEMA, "arrival_no")
        return stream_df.withColumnsRenamed(_UPDATE_COLUMN_MAPPING)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
