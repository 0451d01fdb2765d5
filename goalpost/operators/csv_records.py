"""Parsing of CSV files stored as table rows, each with its own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions.csv_lines import split_cells, split_file

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_records(
    files: DataFrame, columns: Sequence[str], text_column: str = "csv_text"
) -> DataFrame:
    """Explode each file into one row per record, mapping cells to columns by that file's header.

    Adds ``record_no``, the raw ``record``, an ``overlong`` flag (more cells than the header), and
    the requested ``columns``, which are null if missing from the file or from a short record.
    """
    passthrough_columns = [name for name in files.columns if name != text_column]
    text_without_bom = F.ltrim(text_column, F.lit(_BYTE_ORDER_MARK))
    header = F.col("_header")
    column_positions = F.array(
        *[F.array_position(header, name).cast("int") for name in columns]
    )
    records = (
        files.withColumn("_lines", split_file(text_without_bom))
        .withColumn("_header", split_cells(F.get("_lines", 0)))
        .withColumns({"_layout": column_positions, "_width": F.size(header)})
        .select(
            *passthrough_columns,
            "_layout",
            "_width",
            F.posexplode_outer("_lines").alias("_no", "record"),
        )
        .filter(F.col("_no") > 0)
        # Splitting lines is cheap but parsing cells is not, so repartition large files first.
        .repartition(*passthrough_columns, "_no")
        .withColumn("_cells", split_cells(F.col("record")))
    )
    return records.selectExpr(
        *passthrough_columns,
        "bigint(_no) AS record_no",
        "record",
        "size(_cells) > _width AS overlong",
        *[
            f"get(_cells, _layout[{index}] - 1) AS {name}"
            for index, name in enumerate(columns)
        ],
    )
