"""Builders for small test inputs. All generated pointer paths are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cursorsift.schema import PATH_TYPE, TABLE_SCHEMAS
from tests.comparison import tuples

Triple = tuple[int, int, int]

# Maximum coordinate or time value allowed in a record.
MAX_COORDINATE = 999_999_999

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    PATH_TYPE: pa.list_(
        pa.struct([("x", pa.int32()), ("y", pa.int32()), ("t", pa.int64())])
    ),
}


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``name``."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    for path_record in (fields for fields in records if fields.get("points")):
        path_record["points"] = [
            dict(zip("xyt", p)) if isinstance(p, tuple) else p
            for p in path_record["points"]
        ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write input tables to ``folder`` as Parquet files."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str | Path, name: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return tuples(pq.read_table(Path(folder) / f"{name}.parquet"))


def read_paths(folder: str | Path) -> dict[int, list[Triple]]:
    """Return each stored attempt's points by id, skipping null or incomplete points."""
    return {
        traj_id: [
            tuple(p.values()) for p in points or [] if p and None not in p.values()
        ]
        for traj_id, _, points, *_ in read_rows(folder, "attempts")
    }


def make_attempts(
    spark: SparkSession,
    paths: Sequence[Sequence[Triple]],
    labels: Sequence[int | None] = (),
) -> DataFrame:
    """Build an attempts DataFrame, using each path's index as its id."""
    labels = labels or [None] * len(paths)
    rows = [(i, "train", path, 9.0, 16.0, labels[i]) for i, path in enumerate(paths)]
    return make_dataframe(spark, "attempts", rows)


def record(traj_id: int | str, path: Sequence[Triple], label: int | None = None) -> str:
    """Format an attempt as a text record."""
    points = "".join(f"{x},{y},{t};" for x, y, t in path)
    return f"{traj_id} {points} 900,50.5" + ("" if label is None else f" {label}")


def write_delivery_file(
    folder: Path, dataset: str, delivery: int, lines: list[str], end: str = "\n"
) -> str:
    """Write one record file to a new partition of a delivery folder."""
    partition_dir = folder / f"dataset={dataset}" / f"delivery={delivery}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "records.txt").write_bytes(
        "".join(line + end for line in lines).encode()
    )
    return str(folder)


def _random_walk(rng: random.Random, steps: Iterable[Triple]) -> list[Triple]:
    path = [(rng.randint(200, 400), rng.randint(2300, 2600), rng.randint(0, 900))]
    for step in steps:
        path.append(tuple(value + delta for value, delta in zip(path[-1], step)))
    return path


def human_path(rng: random.Random) -> list[Triple]:
    """Generate a human-like path with variable speed, jitter and often a final backtrack."""
    count = rng.randint(20, 50)
    peak_dx = rng.uniform(10, 40)
    forward = [
        round(peak_dx * math.sin(math.pi * i / count) + rng.gauss(0, 3))
        for i in range(count)
    ]
    backward = [-rng.randint(1, 6) for _ in range(rng.choice([0, 3, 6]))]
    return _random_walk(
        rng,
        ((dx, round(rng.gauss(0, 3)), rng.randint(6, 60)) for dx in forward + backward),
    )


def steady_path(rng: random.Random) -> list[Triple]:
    """Generate a horizontal machine path with a constant speed and sampling interval."""
    step = (rng.randint(3, 20), 0, rng.randint(8, 30))
    return _random_walk(rng, [step] * rng.randint(20, 50))


def jumpy_path(rng: random.Random) -> list[Triple]:
    """Generate a machine path with large vertical jumps and long pauses."""
    steps = (
        (rng.randint(10, 60), rng.randint(-150, 150), rng.choice([20, 20, 2000]))
        for _ in range(rng.randint(12, 25))
    )
    return _random_walk(rng, steps)


def make_labeled_paths(seed: int, count: int) -> tuple[list[list[Triple]], list[int]]:
    """Generate human paths and both types of machine path, with their labels."""
    rng = random.Random(seed)
    builders = [
        (human_path, steady_path, human_path, jumpy_path)[i % 4] for i in range(count)
    ]
    return [build(rng) for build in builders], [
        int(build is human_path) for build in builders
    ]
