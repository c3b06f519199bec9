"""Tests for shared scratch storage and KeyedTable."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from cursorsift.sources import keyed_table
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.sources.storage import (
    Folder,
    materialize,
    scratch_folder,
    shared_folder,
)
from cursorsift.sources.tables import small_table, write_table
from tests.comparison import tuples
from tests.failures import SimulatedCrash, stop_before_publishing

SCHEMA = "id bigint, value string"


def make_rows(spark, *pairs):
    return small_table(spark, pairs, SCHEMA)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(scratch_folder(spark, "trial")).parent == checkpoint_dir


def test_materialize_uses_checkpoint_dir_set_after_startup(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialize(session.range(5))
    assert list(tmp_path.glob("*/rdd-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_backs_up_existing_output(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    assert tuples(
        write_table(make_rows(spark, (1, "a")), str(tmp_path / "report"))
    ) == [(1, "a")]
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/report/*")] == [
        "keep me"
    ]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_json("done.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("done.json", {"by": "second"})
    assert folder.read_json("done.json") == {"by": "first"}


@pytest.mark.usefixtures("large_files")
@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_incremental_writes_do_not_rewrite_existing_files(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", broadcast_keys)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert tuples(table.read()) == []
    bulk_rows = [(i, str(i)) for i in range(100, 900)]
    table.upsert(make_rows(spark, (1, "a"), (9, "i"), *bulk_rows), note=["first"])
    initial_files = set(table.read().inputFiles())
    table.append(make_rows(spark, (2, "b"), (2, "bb"), (3, "c"), (4, "d")))
    table.replace(
        make_rows(spark, (2, None), (3, None)), make_rows(spark, (2, "B"), (5, "e"))
    )

    expected = [(1, "a"), (2, "B"), (4, "d"), (5, "e"), (9, "i"), *bulk_rows]
    assert sorted(tuples(table.read())) == expected
    assert tuples(table.lookup(make_rows(spark, (4, None), (7, None)))) == [(4, "d")]
    assert initial_files < set(table.read().inputFiles())
    assert table.note == ["first"]


@pytest.mark.usefixtures("large_files")
def test_outlier_key_does_not_cause_full_table_scan(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.append(make_rows(spark, *((i, "x") for i in range(1000))))
    keys = make_rows(spark, (-(2**63), None), (990, None), (992, None))

    assert tuples(table.narrow_to(keys).select("id")) == [(990,), (992,)]
    assert tuples(table.narrow_to(keys.limit(0))) == []
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", 0)
    assert tuples(table.narrow_to(keys).select("id")) == [(990,), (991,), (992,)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("stride", [1, 4999], ids=["consecutive", "scattered"])
def test_small_upsert_into_large_table_has_low_write_amplification(
    spark, tmp_path, stride
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(
        spark.range(100_000).selectExpr("id", "md5(string(id)) AS value").repartition(5)
    )
    initial_files = list_data_files(tmp_path)
    ids_by_file = (
        table.read()
        .selectExpr("id", "input_file_name() AS file")
        .toPandas()
        .groupby("file")
        .id
    )
    assert (
        len(initial_files) == 8
        and (ids_by_file.max() - ids_by_file.min() + 1 == ids_by_file.size()).all()
    )

    table.upsert(make_rows(spark, *((stride * i, "new") for i in range(20))))
    added_files = list_data_files(tmp_path) - initial_files
    added_bytes, initial_bytes = (
        sum(f.stat().st_size for f in files) for files in (added_files, initial_files)
    )
    assert added_bytes < initial_bytes / 100 and not table.superseded_folders()
    assert table.read().selectExpr("count(*)", "count_if(value = 'new')").first() == (
        100_000,
        20,
    )


@pytest.mark.usefixtures("large_files")
def test_compaction_bounds_file_count_without_restoring_deleted_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    rng = random.Random(1)
    expected = [(i, rng.randbytes(20).hex()) for i in range(200)]
    table.append(make_rows(spark, *expected))
    for step in range(10):
        deleted_ids = rng.sample(range(40), 6) if step % 3 else []
        new_rows = [(rng.randrange(40), str(step)) for _ in range(4)]
        table.replace(
            make_rows(spark, *((i, None) for i in deleted_ids)),
            make_rows(spark, *new_rows),
        )
        expected = [row for row in expected if row[0] not in deleted_ids] + new_rows
        assert sorted(tuples(table.read())) == sorted(expected)
        assert (
            len([file for file in table.read().inputFiles() if "/rows/" in file]) <= 5
        )
    assert table.superseded_folders()


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(make_rows(spark, (1, "old")), note=1)
    with stop_before_publishing("commits"), pytest.raises(SimulatedCrash):
        table.upsert(make_rows(spark, (1, "new"), (2, "new")), note=2)

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert (tuples(reopened.read()), reopened.note) == ([(1, "old")], 1)


def test_small_files_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for i in range(4):
        table.append(make_rows(spark, (i, "x")))
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 4)


def test_cleanup_only_deletes_files_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "GRACE_COMMITS", 0)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(
        make_rows(spark, (1, "earlier run"))
    )
    prior_run_files = list_data_files(tmp_path)

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for value in ("second", "third"):
        table.upsert(make_rows(spark, (1, value)))
    assert tuples(table.read()) == [(1, "third")]
    assert (
        prior_run_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path)) == len(prior_run_files) + 1
    )
