"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a 1e-9 tolerance for floats."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def roc_area(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute pairwise ROC AUC with human as the positive class, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def f_score(labels: Iterable[int], predictions: Iterable[int]) -> float:
    """Compute ``100 * 5PR / (2P + 3R)`` from the precision and recall of the machine class."""
    is_machine = np.array(list(labels)) == 0
    is_flagged = np.array(list(predictions)) == 0
    return (
        500
        * (is_machine & is_flagged).sum()
        / max(3 * is_flagged.sum() + 2 * is_machine.sum(), 1)
    )


def assert_matches_sql(result: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query ``sql``."""
    expected = run_sql(folder, sql)
    assert result.columns == expected.column_names
    assert_same_rows(tuples(result), tuples(expected))
