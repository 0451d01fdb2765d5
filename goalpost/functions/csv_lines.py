"""Parsing of CSV records that have no fixed schema to pass to Spark's CSV reader."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted cell (inner quotes doubled) or any text up to the next comma.
_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# A record ends at an unquoted line break. A quote not closed at the end of a cell is literal text.
_RECORD_CELL_PATTERN = (
    r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
)
_RECORD_PATTERN = rf"({_RECORD_CELL_PATTERN}(?:,{_RECORD_CELL_PATTERN})*+)(?:\r?\n|\z)"


def split_file(text: Column) -> Column:
    """Split a CSV file into non-empty records, preserving line breaks inside quoted cells."""
    records = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))
    lines = F.split(text, r"\r?\n")
    return F.array_remove(F.when(text.contains('"'), records).otherwise(lines), "")


def is_complete_record(line: Column) -> Column:
    """Check that every quoted cell in a line is closed and that any CR is at the end of the line."""
    cell_pattern = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|(?!")[^,\r]*+)'
    return line.rlike(rf"\A{cell_pattern}(?:,{cell_pattern})*+\r?\z")


def split_cells(record: Column) -> Column:
    """Split a record into cells, unquoting them without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), unquoted).otherwise(cell)

    cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL_PATTERN)),
        unquote,
    )
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ","))


def count_cells(record: Column) -> Column:
    """Count the cells in a record."""
    return F.regexp_count(F.concat(F.lit(","), record), F.lit(_CELL_PATTERN))
