"""Check every SQL-expressible query against its reference SQL on tables of edge-case rows."""

import pytest

from cursorsift.plans import (
    evaluation_sql,
    exploration_sql,
    features_sql,
    paths_sql,
    records_sql,
    similarity_sql,
    streams_sql,
    traffic_sql,
)
from cursorsift.plans.catalogue import all_queries
from tests.comparison import assert_matches_sql, get_physical_plan

SQL_MODULES = (
    records_sql,
    paths_sql,
    features_sql,
    exploration_sql,
    evaluation_sql,
    traffic_sql,
    streams_sql,
    similarity_sql,
)
QUERIES = all_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}

# These queries range-partition or salt their groups; tiny inputs only split with `many_partitions`.
SPLITTING = (
    "device_rhythm",
    "feature_drift",
    "feature_separation",
    "precision_recall_curve",
    "replayed_paths",
    "speed_profile_by_class",
    "target_landing_rank",
)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, odd_tables, name, request):
    if name in SPLITTING:
        request.getfixturevalue("many_partitions")
    result = QUERIES[name](spark, odd_tables)
    assert_matches_sql(result, odd_tables, SQL[name])
    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
