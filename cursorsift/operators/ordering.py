"""Exact running totals and medians over groups of any size.

An ordered window sorts each whole group in a single task. This module range-partitions each group
instead, and uses a small table of subtotals to carry the running totals across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cursorsift.operators.columns import derive, summarize
from cursorsift.sources.storage import materialize


def with_range_id(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Range-partition by ``order`` and add the ascending partition id as column ``name``.

    The range bounds are sampled, so the result is materialized to keep ids consistent across reads.
    """
    return materialize(
        derive(df.repartitionByRange(*order), **{name: "spark_partition_id()"})
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For each column ``w`` of ``weights``, add ``w_so_far`` (inclusive) and ``w_total``.

    The ``by`` columns must be non-null, and ``order`` must be unique within each group.
    """
    partitioned = with_range_id(df, [*by, *order], "_range")
    range_keys = [*by, "_range"]
    partition_by = f"PARTITION BY {', '.join(by)}"

    subtotals = summarize(partitioned, range_keys, **{w: f"sum({w})" for w in weights})
    offsets = subtotals.selectExpr(
        *range_keys,
        *(
            f"sum({w}) OVER ({partition_by} ORDER BY _range) - {w} AS _before_{w}"
            for w in weights
        ),
        *(f"sum({w}) OVER ({partition_by}) AS {w}_total" for w in weights),
    )
    window = (
        f"{partition_by}, _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    # The window needs the same shuffle as the join, so a broadcast join would save nothing.
    return partitioned.join(offsets.hint("merge"), range_keys).selectExpr(
        *df.columns,
        *(f"_before_{w} + sum({w}) OVER ({window}) AS {w}_so_far" for w in weights),
        *(f"{w}_total" for w in weights),
    )


def median_of_totals(value: str, weight: str) -> str:
    """Build an interpolated-median aggregate of ``value`` over ``with_running_totals`` output."""

    def value_at(rank: str) -> str:
        contains_rank = (
            f"{rank} > {weight}_so_far - {weight} AND {rank} <= {weight}_so_far"
        )
        return f"max(if({contains_rank}, {value}, NULL))"

    return f"({value_at(f'({weight}_total + 1) div 2')} + {value_at(f'{weight}_total div 2 + 1')}) / 2"


def value_distribution(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count rows per group and distinct ``value`` as ``n``, with ``n_so_far`` and ``n_total``."""
    return with_running_totals(
        summarize(df, [*by, value], n="count(*)"), by, [value], ["n"]
    )
