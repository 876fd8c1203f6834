"""Listing, checking and typing the CSV files of a download, given as a table of lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    transform,
    when,
)

from panelstats.columns import PER_GAME_COLUMNS, TEXT_COLUMNS, TOTALS_COLUMNS
from panelstats.functions import csv_text
from panelstats.sources.scratch import as_lookup

FILE_ORDER_COLUMNS = ("file_name", "line_no")

_VALIDATION_COLUMNS = ("reason", "bad_column", "line")


@dataclass(frozen=True)
class CsvLayout:
    """Which files hold a table, and their columns. Columns not named as text are numbers."""

    pattern: str
    columns: tuple[str, ...]
    text: tuple[str, ...] = TEXT_COLUMNS
    whole: tuple[str, ...] = ("season",)

    def type_of(self, name: str) -> str:
        return (
            "string"
            if name in self.text
            else "bigint" if name in self.whole else "double"
        )


TOTALS_LAYOUT = CsvLayout("Player Totals*.csv", TOTALS_COLUMNS)
PER_GAME_LAYOUT = CsvLayout("Player Per Game*.csv", PER_GAME_COLUMNS)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Per file: its number of lines, and its first line's number and fields (null if empty)."""
    position = when(col("line").isNotNull(), col("line_no"))
    files = lines.groupBy("file_name").agg(
        count("line").alias("line_count"),
        F.min(position).alias("header_line_no"),
        min_by("line", position).alias("header"),
    )
    fields = csv_text.split_fields(csv_text.strip_bom(col("header")))
    return files.withColumn("header_fields", fields)


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Every CSV file with its number of lines after the header and of header fields."""
    has_header = csv_text.strip_bom(col("header")) != ""
    width = when(has_header, size("header_fields")).otherwise(0)
    return extract_headers(lines.filter(csv_text.file_name_matches("*.csv"))).select(
        "file_name",
        greatest(col("line_count") - 1, lit(0)).alias("row_count"),
        width.cast("bigint").alias("column_count"),
    )


def check_headers(lines: DataFrame, layout: CsvLayout = TOTALS_LAYOUT) -> DataFrame:
    """Whether each file's header is the expected one, and the names it lacks or adds."""
    expected = lit(list(layout.columns))
    found = coalesce("header_fields", array())
    status = (
        when(col("line_count") == 0, "empty")
        .when(found == expected, "ok")
        .otherwise("different")
    )

    def only_in(names: Column, others: Column) -> Column:
        return array_join(sort_array(array_except(names, others)), "|")

    return extract_headers(
        lines.filter(csv_text.file_name_matches(layout.pattern))
    ).select(
        "file_name",
        status.alias("status"),
        only_in(expected, found).alias("missing_columns"),
        only_in(found, expected).alias("extra_columns"),
    )


def parse_and_validate_lines(
    lines: DataFrame, layout: CsvLayout = TOTALS_LAYOUT
) -> DataFrame:
    """Every non-empty line after a header, as typed columns or with a ``reason`` to refuse it.

    The reason is the first of ``header``, ``field_count`` and ``number`` that applies;
    ``bad_column`` names the leftmost invalid number. Only a refused line keeps its text.
    """
    well_formed = (
        col("header_accepted") & col("record")[csv_text.CORRUPT_RECORD_COLUMN].isNull()
    )
    types = [layout.type_of(name) for name in layout.columns]
    doubtful = well_formed & ~csv_text.is_simple_record(col("line"), types)
    body = _with_columns_evaluated_once(
        _data_lines(lines.filter(csv_text.file_name_matches(layout.pattern)), layout),
        record=csv_text.parse_record(col("line"), layout.columns),
        cells=when(well_formed, transform(array("record.*"), csv_text.null_if_missing)),
        bad_column=when(doubtful, _first_invalid_column(layout)),
    )
    reason = (
        when(~col("header_accepted"), "header")
        .when(~well_formed, "field_count")
        .when(col("bad_column").isNotNull(), "number")
    )
    return body.select(
        *FILE_ORDER_COLUMNS,
        reason.alias("reason"),
        "bad_column",
        when(reason.isNotNull(), col("line")).alias("line"),
        *(_cast_field(layout, name) for name in layout.columns),
    )


def _data_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """The non-empty lines after each file's first, with ``header_accepted``."""
    verdicts = extract_headers(lines).select(
        "file_name",
        "header_line_no",
        (col("header_fields") == lit(list(layout.columns))).alias("header_accepted"),
    )
    # Looking up only the unusual files keeps the lookup small, however many files there are.
    unusual = as_lookup(verdicts.filter("NOT header_accepted OR header_line_no != 1"))
    return (
        lines.join(unusual, "file_name", "left")
        .fillna({"header_line_no": 1, "header_accepted": True})
        .filter("line_no > header_line_no AND line != ''")
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns. Plain ones would be copied into every filter; exploded ones are not."""
    for name, column in columns.items():
        rows = rows.withColumn(name, explode(array(column)))
    return rows


def _cast_field(layout: CsvLayout, name: str) -> Column:
    index = layout.columns.index(name)
    if name in layout.whole:
        return csv_text.parse_bigint(get("cells", index)).alias(name)
    return expr(f"try_cast(get(cells, {index}) AS {layout.type_of(name)}) AS `{name}`")


def _first_invalid_column(layout: CsvLayout) -> Column:
    def among(index: Column, names: tuple[str, ...]) -> Column:
        return index.isin([layout.columns.index(name) for name in names])

    def readable(cell: Column, index: Column) -> Column:
        fits = ~among(index, layout.whole) | csv_text.parse_bigint(cell).isNotNull()
        return (
            cell.isNull()
            | among(index, layout.text)
            | (csv_text.is_number(cell) & fits)
        )

    first_unreadable = array_position(transform("cells", readable), False)
    return get(lit(list(layout.columns)), (first_unreadable - 1).cast("int"))


def valid_records(judged: DataFrame) -> DataFrame:
    """The readable lines as typed rows, with the file and line they came from."""
    return judged.filter("reason IS NULL").drop(*_VALIDATION_COLUMNS)


def refused_lines(judged: DataFrame) -> DataFrame:
    """The unreadable lines, unchanged, with their place and reason."""
    return judged.filter("reason IS NOT NULL").select(
        *FILE_ORDER_COLUMNS, *_VALIDATION_COLUMNS
    )
