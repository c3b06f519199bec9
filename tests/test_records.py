"""Test text record validation, decoding and encoding. All lines, valid or malformed, are synthetic."""

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cursorsift.functions.records import format_decimal
from cursorsift.operators import records
from cursorsift.sources import text
from cursorsift.sources.tables import small_table
from tests.builders import MAX_COORDINATE, make_attempts, make_dataframe, record
from tests.comparison import tuples
from tests.odd_rows import FAULTS

coordinates = st.integers(-MAX_COORDINATE, MAX_COORDINATE)
paths = st.lists(
    st.tuples(coordinates, coordinates, coordinates), min_size=1, max_size=8
)


def test_validation_reports_first_error_per_line(spark):
    lines = make_dataframe(spark, "train_lines", [(1, line) for line in FAULTS])
    validated = records.validate_records(lines, labeled=True)
    assert dict(tuples(validated.select("line", "error"))) == FAULTS


def test_strips_only_one_trailing_carriage_return(spark):
    lines = make_dataframe(
        spark,
        "train_lines",
        [(1, "1 0,0,0 5,5\r"), (1, "1 0,0,0 5,5\r\r"), (1, "\r\r")],
    )
    assert tuples(records.validate_records(lines, labeled=False).drop("delivery")) == [
        ("1 0,0,0 5,5", None),
        ("1 0,0,0 5,5\r", "bad_target"),
        ("\r", "field_count"),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_labeled_and_unlabeled_records_decode_to_same_schema(spark, tmp_path, end):
    (tmp_path / "train.txt").write_bytes(
        f"007 10,50,9;-2,50,3 17.5,9 1{end}{end}oops".encode()
    )
    (tmp_path / "test.txt").write_bytes(f"7 10,50,9;-2,50,3; 17.5,9{end}".encode())
    labeled = text.scan_labeled(spark, str(tmp_path / "train.txt"))
    unlabeled = text.scan_unlabeled(spark, str(tmp_path / "test.txt"), strict=True)

    points = [{"x": 10, "y": 50, "t": 9}, {"x": -2, "y": 50, "t": 3}]
    assert labeled.dtypes == unlabeled.dtypes
    assert tuples(labeled) == [(7, points, 17.5, 9.0, 1)]
    assert tuples(unlabeled) == [(7, points, 17.5, 9.0, None)]


def test_strict_scan_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "train.txt").write_text("1 0,0,0; 5,5 1\n2 0,0; 5,5 1\n")
    with pytest.raises(SparkRuntimeException, match="bad_point"):
        text.scan_labeled(spark, str(tmp_path / "train.txt"), strict=True).count()


def test_long_line_is_validated_and_decoded_without_truncation(spark):
    line = record(1, [(i, -i, i) for i in range(100_000)])
    lines = make_dataframe(
        spark, "train_lines", [(1, line), (1, line.replace("; ", ";x "))]
    )
    validated = records.validate_records(lines, labeled=False)
    assert tuples(validated.select("error")) == [(None,), ("bad_point",)]
    assert tuples(records.decode_records(validated).selectExpr("size(points)")) == [
        (100_000,)
    ]


def test_malformed_fields_parse_to_null(spark):
    rows = [("1,2,3;", "4,5.5"), ("1,2;", "NaN,5"), (None, None)]
    fields = small_table(spark, rows, "listed string, pair string")
    parsed = records.parse_target(records.parse_points(fields, "listed"), "pair")
    assert tuples(parsed.drop("listed", "pair")) == [
        ([{"x": 1, "y": 2, "t": 3}], 4.0, 5.5),
        (None, None, None),
        (None, None, None),
    ]


@given(st.lists(paths, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, input_paths):
    attempts = make_attempts(
        spark, input_paths, [i % 2 for i in range(len(input_paths))]
    )
    validated = records.validate_records(
        records.encode_records(attempts).select("dataset", "line")
    )
    assert tuples(records.decode_records(validated)) == tuples(attempts.drop("dataset"))


@given(st.lists(st.floats(-1e15, 1e15), min_size=50, max_size=100))
@example(
    [-0.0, 9.0, 17.5, 1e-7, -2e-3, 0.1 + 0.2, 1e7 + 0.5, 1e15, 2e23, -1.5e300, 1e-300]
)
def test_format_decimal_uses_shortest_positional_notation(spark, values):
    df = small_table(spark, [(value,) for value in values], "value double")
    expected = [
        (np.format_float_positional(value + 0.0, trim="-"),) for value in values
    ]
    assert tuples(df.selectExpr(format_decimal("value"))) == expected


def test_deliveries_write_read_round_trip(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}1"
    rows = [
        ("a/b=c %41", 3, bom_line),
        ("a/b=c %41", 3, " x\r"),
        ("", 10, "y"),
        ("007", 2, ""),
    ]
    output_dir = str(tmp_path / "files")
    text.write_deliveries(
        make_dataframe(spark, "test_lines", [*rows, ("A", 1, bom_line)]), output_dir
    )

    assert sorted(tuples(text.read_deliveries(spark, output_dir))) == sorted(
        [*rows, ("A", 1, bom_line)]
    )
    assert text.list_deliveries(spark, output_dir) == [
        ("", 10),
        ("007", 2),
        ("A", 1),
        ("a/b=c %41", 3),
    ]


def test_bom_prefixed_lines_are_written_to_single_file(spark, tmp_path):
    rows = [("a", 1, f"\N{BYTE ORDER MARK}{n % 250}") for n in range(300)]
    text.write_deliveries(
        make_dataframe(spark, "test_lines", rows).repartition(4),
        str(tmp_path / "files"),
    )
    assert sorted(
        tuples(text.read_deliveries(spark, str(tmp_path / "files")))
    ) == sorted(rows)
    assert len(list(tmp_path.rglob("part-*"))) == 1
