"""Tests for idempotent table writes across job restarts."""

import json
from unittest import mock

import pytest

from cursorsift.sources.tables import write_once


@pytest.mark.parametrize("size", [0, 5])
def test_write_once_does_not_rebuild_completed_table(spark, tmp_path, size):
    build = mock.Mock(return_value=spark.range(size))
    for _ in range(2):
        table = write_once(spark, str(tmp_path), "ids", build, "may")
        assert table.columns == ["id"] and table.count() == size
    assert build.call_count == 1
    assert json.loads((tmp_path / "ids.json").read_text()) == {
        "source": "may",
        "rows": size,
    }
    with pytest.raises(ValueError, match="made from may, not from june"):
        write_once(spark, str(tmp_path), "ids", build, "june")


def test_write_once_backs_up_incomplete_table(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "ids"))
    assert (
        write_once(spark, str(tmp_path), "ids", lambda: spark.range(5), "may").count()
        == 5
    )
    assert list(tmp_path.glob("_replaced/*/ids/*.parquet"))
