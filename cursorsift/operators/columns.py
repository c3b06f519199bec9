"""Projections and aggregations from named SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append one column per keyword argument in a single projection.

    An expensive column referenced several times downstream stays in its own projection and is
    computed once per row. Unused columns are pruned.
    """
    return rows.selectExpr("*", *_alias_expressions(expressions))


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``by`` columns and compute one aggregate per keyword argument."""
    return rows.groupBy(*by).agg(*map(expr, _alias_expressions(aggregates)))
