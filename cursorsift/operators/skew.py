"""Salted joins and aggregations for skewed keys.

The salt is derived from a column that varies within the key, spreading a hot key across all shuffle
partitions. The other side is replicated only for the salts each key uses, so rare keys add no
overhead. Salts are hashed rather than random so that task retries partition rows deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cursorsift.operators.columns import derive, summarize

# At this row count, a hash table of a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return derive(df, _salt=f"pmod(xxhash64({spread_by}), {num_salts})")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a skewed ``df`` to a ``lookup`` with few rows per key, using salting.

    ``df`` is scanned twice, the second time only for its join keys.
    """
    salted = _with_salt(df, spread_by)
    replicated_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough."""
    return lookup.hint("broadcast") if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise ``salted_join``.

    ``lookup`` must have narrow rows and should be materialized, since counting it triggers a job.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(lookup.hint("broadcast"), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def with_group_totals(
    df: DataFrame, by: Sequence[str], spread_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add window-style group aggregates to each row without shuffling a group to one partition.

    Each keyword is a pair of ``min``, ``max`` or ``sum`` and the expression to aggregate.
    The ``by`` columns must not contain nulls. ``df`` is scanned twice.
    """
    salted = _with_salt(df, spread_by)
    key = [*by, "_salt"]
    partial = summarize(
        salted, key, **{name: f"{fn}({expr})" for name, (fn, expr) in aggs.items()}
    )
    window = f"OVER (PARTITION BY {', '.join(by)})"
    final_aggs = (f"{fn}({name}) {window} AS {name}" for name, (fn, _) in aggs.items())
    return salted.join(partial.selectExpr(*key, *final_aggs), key).drop("_salt")
