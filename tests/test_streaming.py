"""Tests that stream results do not depend on arrival order, batching, restarts or failures."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cursorsift.models.detector import train
from cursorsift.operators.features import extract_features
from cursorsift.operators.pointer_log import assemble_trajectories
from cursorsift.plans import streams_sql
from cursorsift.sources.tables import read_table
from cursorsift.streaming import jobs
from cursorsift.streaming.sessions import LiveSessions
from tests.builders import (
    make_arrow_table,
    make_attempts,
    write_delivery_file,
    make_dataframe,
    make_labeled_paths,
    read_rows,
    record,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, tuples
from tests.failures import stop_before_publishing
from tests.odd_rows import GOLDEN_PATH, NOON
from tests.small_models import SMALL_FOREST

STREAMED_TABLES = ("pointer_log", "challenges", "detector_scores", "label_reviews")

# Each case is (job, reference SQL, tables where a crash is injected before the commit).
CASES = {
    "features": (
        jobs.attempt_features,
        streams_sql.STREAM_ATTEMPT_FEATURES,
        ["attempts"],
    ),
    "outcomes": (
        jobs.challenge_outcomes,
        streams_sql.STREAM_CHALLENGE_OUTCOMES,
        ["outcomes"],
    ),
    "sessions": (
        jobs.device_sessions,
        streams_sql.STREAM_DEVICE_SESSIONS,
        ["sessions"],
    ),
    "flag_rate": (jobs.flag_rate, streams_sql.STREAM_FLAG_RATE, ["rates"]),
    "review_score": (
        jobs.review_score,
        streams_sql.STREAM_REVIEW_SCORE,
        ["standings", "opinions"],
    ),
}


def add_file(input_dir: Path, name: str, rows: list[tuple]) -> None:
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def add_random_half(input_dir: Path, source_dir: str, half: int) -> str:
    """Append a random half of each streamed table's rows, ignoring event-time order."""
    for name in STREAMED_TABLES:
        rows = read_rows(source_dir, name)
        random.Random(11).shuffle(rows)
        add_file(input_dir, name, rows[half::2])
    return write_tables(input_dir, detectors=read_rows(source_dir, "detectors"))


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit so the stream reprocesses that batch on restart."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.usefixtures("large_files")
@pytest.mark.parametrize("case", CASES)
def test_stream_matches_batch_with_out_of_order_data_and_crashes(
    spark, odd_tables, tmp_path, case
):
    job, sql, crash_tables = CASES[case]
    input_dir = add_random_half(tmp_path / "in", odd_tables, half=0)
    output_dir = str(tmp_path / "out")
    assert_matches_sql(job(spark, input_dir, output_dir).run(), input_dir, sql)

    add_random_half(tmp_path / "in", odd_tables, half=1)
    for table in crash_tables:
        with stop_before_publishing(f"{table}/commits"), pytest.raises(
            StreamingQueryException
        ):
            job(spark, input_dir, output_dir).run()
    job(spark, input_dir, output_dir).run()
    uncommit_last_batch(tmp_path / "out")
    assert_matches_sql(job(spark, input_dir, output_dir).run(), odd_tables, sql)


def test_streaming_predictions_match_batch_predictions(spark, odd_tables, tmp_path):
    train_df = make_attempts(spark, *make_labeled_paths(seed=5, count=80))
    detector = train(extract_features(train_df, SMALL_FOREST.features), SMALL_FOREST)
    detector.save(spark, str(tmp_path / "model"))
    for half in (0, 1):
        input_dir = add_random_half(tmp_path / "in", odd_tables, half)
        actual = jobs.score_attempts(spark, input_dir, str(tmp_path)).run()

    log = read_table(spark, odd_tables, "pointer_log")
    challenges = read_table(spark, odd_tables, "challenges")
    trajectories = assemble_trajectories(log, challenges).selectExpr(
        "*", "size(points) AS size"
    )
    assert_same_rows(
        tuples(actual), tuples(detector.classify(trajectories, ["traj_id", "size"]))
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*minutes: int) -> list[tuple]:
        rows = [(m // 8, m, 1, 0, 0, 0, NOON.replace(minute=m), NOON) for m in minutes]
        add_file(tmp_path / "in", "pointer_log", rows)
        sessions = tuples(
            jobs.device_sessions(spark, str(tmp_path / "in"), str(tmp_path)).run()
        )
        return sorted(
            (start.minute, end.minute, *rest) for _, start, end, *rest in sessions
        )

    assert ingest_and_get_sessions(1, 11, 12, 30) == [
        (1, 1, 1, 1),
        (11, 12, 1, 2),
        (30, 30, 1, 1),
    ]
    assert ingest_and_get_sessions(6, 12) == [(1, 12, 2, 4), (30, 30, 1, 1)]


@pytest.mark.usefixtures("large_files")
def test_state_reads_stay_constant_with_long_running_session_and_clock_skew(
    spark, tmp_path
):
    read_counts = []

    class InstrumentedSessions(LiveSessions):
        def _earlier_rows(self, batch, batch_id, chained):
            prior_rows = super()._earlier_rows(batch, batch_id, chained)
            read_counts.append(
                (prior_rows.count(), chained.where("points IS NOT NULL").count())
            )
            return prior_rows

    table = InstrumentedSessions(spark, str(tmp_path))
    log = []
    for step in range(5):
        now, skewed_time = NOON + timedelta(minutes=4 * step), NOON - timedelta(
            days=9000 - step
        )
        rows = [(step + seq // 10, 19 - seq, 1, 0, 0, 0, now, now) for seq in range(20)]
        rows.append((-1 - step, 0, 1, 0, 0, 0, skewed_time, now))
        rows.append((99 + step, 0, 2 + step, 0, 0, 0, now, now))
        table.apply(table.changes(make_dataframe(spark, "pointer_log", rows)), step)
        log += rows

    input_dir = write_tables(tmp_path / "all", pointer_log=log)
    assert_matches_sql(table.read(), input_dir, streams_sql.STREAM_DEVICE_SESSIONS)
    assert read_counts == [(0, 0)] + [(10, 1)] * 4


def test_streaming_ingest_appends_each_distinct_line_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    line_1, zero_padded_line, line_2 = (
        record(traj_id, GOLDEN_PATH) for traj_id in ("1", "01", "2")
    )

    table, sources = jobs.ingest_lines(spark, str(input_dir), str(tmp_path))
    query = table.follow(*sources, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert table.read().count() == 0
        # "junk" is a synthetic malformed line.
        write_delivery_file(
            tmp_path / "staged", "a", 1, [line_1, line_1, "junk", ""], end="\r\n"
        )
        (tmp_path / "staged" / "dataset=a").rename(input_dir / "dataset=a")
        query.processAllAvailable()
    finally:
        query.stop()

    uncommit_last_batch(tmp_path)
    write_delivery_file(input_dir, "a", 2, [line_1, zero_padded_line, line_2, "junk"])
    write_delivery_file(input_dir, "b", 1, [line_1])
    ingested = jobs.ingest_lines(spark, str(input_dir), str(tmp_path)).run()
    point_counts = ingested.selectExpr("dataset", "traj_id", "size(points)")

    assert sorted(tuples(point_counts)) == [
        ("a", 1, 7),
        ("a", 1, 7),
        ("a", 2, 7),
        ("b", 1, 7),
    ]
    assert sorted(tuples(table.quarantined())) == [
        ("a", n, "junk", "field_count") for n in (1, 2)
    ]
