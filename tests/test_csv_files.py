"""Tests for reading downloads from CSV files or packed Parquet. All malformed lines are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelstats.functions.csv_text import parse_record, split_fields
from panelstats.operators import csv_files
from panelstats.operators.csv_files import CsvLayout
from panelstats.plans.raw import RawData
from panelstats.queries import files
from panelstats.sources.download import LINES_SCHEMA, read_download
from panelstats.sources.tables import create_small_df
from tests.brute_force import read_totals_files
from tests.support import assert_close, assert_same_rows, collect_sorted

LAYOUT = CsvLayout("part_*.csv", ("season", "player", "pts"), text=("player",))


def make_download_df(spark, contents: dict[str, list]):
    rows = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, LINES_SCHEMA)


def judge(spark, *lines):
    contents = {"part_1.csv": ["season,player,pts", *lines]}
    return csv_files.parse_and_validate_lines(make_download_df(spark, contents), LAYOUT)


def test_scan_and_rejects_match_reference_reader(spark, data_dir):
    records, rejected = read_totals_files(data_dir)
    assert records and rejected
    assert_close(files.csv_scan(spark, data_dir).collect(), records)
    assert_close(files.csv_rejects(spark, data_dir).collect(), rejected)


def test_csv_directory_matches_packed_download(spark, data_dir, download_dir):
    raw = RawData(spark, download_dir)
    assert_same_rows(raw.csv_records().drop("line_no"), files.csv_scan(spark, data_dir))
    assert_same_rows(
        csv_files.build_file_inventory(raw.lines()),
        files.csv_inventory(spark, data_dir),
    )
    assert_same_rows(
        csv_files.check_headers(raw.lines()), files.csv_header_check(spark, data_dir)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    names = ("a + b 100%.csv", "[c].csv")
    contents = {name: [f"{name} {n}" for n in range(1, 400)] for name in names}
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    lines_df = read_download(spark, tmp_path).filter("line IS NOT NULL")
    assert_same_rows(lines_df, make_download_df(spark, contents))


def test_missing_files_raise_unless_optional(spark, tmp_path):
    (tmp_path / "Other.csv").write_text("a,b\n")
    for location in (tmp_path, tmp_path / "nowhere", tmp_path / "nowhere.parquet"):
        assert RawData(spark, location).csv_records(optional=True) is None
        with pytest.raises(FileNotFoundError, match="Player Totals"):
            RawData(spark, location).totals()


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a", \\é'), min_size=3, max_size=3), min_size=20, max_size=40
    )
)
def test_parsing_round_trips_csv_writer_output(spark, records):
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerows(records)
        lines += buffer.getvalue().splitlines()
    lines_df = create_small_df(spark, enumerate(lines), "n int, line string")
    fields_df = lines_df.select("n", split_fields(col("line")).alias("fields"))
    assert [fields for _, fields in collect_sorted(fields_df)] == records * 2
    parsed_df = lines_df.select("n", parse_record(col("line"), "abc").alias("record"))
    assert [list(record) for _, record in collect_sorted(parsed_df)] == [
        [field or None for field in (*record, "")] for record in records * 2
    ]


def test_parses_null_markers_and_numeric_formats(spark):
    validated_df = judge(
        spark, '2003.0, NA ,"NA"', ' +2e3 ,"",-.5', "9007199254740993,#N/A N/A,1.", ""
    )
    assert collect_sorted(csv_files.valid_records(validated_df).drop("file_name")) == [
        (2, 2003, " NA ", None),
        (3, 2000, None, -0.5),
        (4, 9007199254740993, None, 1.0),
    ]
    assert csv_files.refused_lines(validated_df).isEmpty()


def test_rejection_reasons(spark):
    invalid_numbers = ["1d", "Infinity", "1e999", "0x10", "1 2", " ", "-", "\t1"]
    expected_by_line = {
        f"2000,x,{text}": ("number", "pts") for text in invalid_numbers
    } | {
        "2000.5,x,word": ("number", "season"),
        "1e30,x,1": ("number", "season"),
        "season,player,pts": ("number", "season"),
        "word,x": ("field_count", None),
        "2000,x,1,": ("field_count", None),
        "," * 30_000: ("field_count", None),
    }
    rejected = csv_files.refused_lines(judge(spark, *expected_by_line)).collect()
    assert {
        row.line: (row.reason, row.bad_column) for row in rejected
    } == expected_by_line


def test_long_quoted_field_is_parsed_intact(spark):
    name = 'said "so", ' * 20_000
    validated_df = judge(spark, '2000,"' + name.replace('"', '""') + '",1')
    assert collect_sorted(csv_files.valid_records(validated_df), "player") == [(name,)]


def test_header_validation(spark):
    lines_df = make_download_df(
        spark,
        {
            "part_bom.csv": [None, '\N{BOM}"season",player,pts', "2000,x,1"],
            "part_empty.csv": [None],
            "part_order.csv": ["pts,player,season", "1,x,2000"],
            "part_other.csv": ['season,"b, a",Pts,Pts'],
            "partXblank.csv": ["", "1"],
            "part_loud.CSV": ["x"],
        },
    )
    assert collect_sorted(csv_files.check_headers(lines_df, LAYOUT)) == [
        ("part_bom.csv", "ok", "", ""),
        ("part_empty.csv", "empty", "player|pts|season", ""),
        ("part_order.csv", "different", "", ""),
        ("part_other.csv", "different", "player|pts", "Pts|b, a"),
    ]
    assert collect_sorted(csv_files.build_file_inventory(lines_df)) == [
        ("partXblank.csv", 1, 0),
        ("part_bom.csv", 1, 3),
        ("part_empty.csv", 0, 0),
        ("part_order.csv", 1, 3),
        ("part_other.csv", 0, 4),
    ]
    assert collect_sorted(
        csv_files.parse_and_validate_lines(lines_df, LAYOUT),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("part_bom.csv", 3, None),
        ("part_order.csv", 2, "header"),
    ]
