"""Resumable batch scoring, one delivery at a time, so an interruption loses at most one."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.jobs.training import fit_and_save
from cursorsift.models.detector import Detector
from cursorsift.models.presets import FOREST, Preset
from cursorsift.operators.columns import derive
from cursorsift.operators.records import latest_records, validate_records
from cursorsift.sources.storage import Folder, move_aside_existing
from cursorsift.sources.tables import empty_table, balanced_task_count
from cursorsift.sources.text import list_deliveries, read_deliveries

_VERDICTS = "delivery int, traj_id bigint, n_points bigint, human_score double, predicted_label int"

# A step is complete only once its marker file exists. The marker is written after the step's data.
_MODEL_MARKER = "finished/model.json"


def _completion_marker_path(delivery: int) -> str:
    return f"finished/deliveries/{delivery}.json"


def _list_finished_deliveries(output: Folder) -> list[int]:
    file_names = output.names("finished/deliveries")
    return sorted(
        int(name.removesuffix(".json")) for name in file_names if name.endswith(".json")
    )


def _detector(
    spark: SparkSession, input_folder: str, output: Folder, preset: Preset
) -> Detector:
    if output.has(_MODEL_MARKER):
        return Detector.load(spark, f"{output.path}/model")
    detector = fit_and_save(spark, input_folder, output.path, preset)
    output.publish_json(_MODEL_MARKER, {"preset": preset.name})
    return detector


def _score_lines(lines: DataFrame, detector: Detector) -> DataFrame:
    records = latest_records(
        validate_records(lines), per_delivery=True, tasks=balanced_task_count(lines)
    )
    with_path_size = derive(records, path_size="bigint(size(points))")
    predictions = detector.classify(
        with_path_size, ["traj_id", "path_size"], batched=True
    )
    return predictions.withColumnRenamed("path_size", "n_points")


def read_finished_predictions(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the predictions for finished deliveries, skipping partially written partitions."""
    finished_deliveries = _list_finished_deliveries(Folder(spark, output_folder))
    empty_df = empty_table(spark, _VERDICTS)
    if not finished_deliveries:
        return empty_df
    base_path = f"{output_folder}/verdicts"
    partition_paths = [
        f"{base_path}/delivery={delivery}" for delivery in finished_deliveries
    ]
    reader = spark.read.schema(_VERDICTS).option("basePath", base_path)
    return reader.parquet(*partition_paths).select(empty_df.columns)


def score_deliveries(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    dataset: str,
    preset: Preset = FOREST,
    stop_before: int | None = None,
) -> DataFrame:
    """Score the pending deliveries of ``dataset`` and return predictions for all finished ones.

    The first run fits and saves the model, and later runs load it. An interrupted delivery is
    rewritten. ``stop_before`` defers that delivery and all higher-numbered ones to a later run.
    """
    output = Folder(spark, output_folder)
    detector = _detector(spark, input_folder, output, preset)
    deliveries = [
        number
        for name, number in list_deliveries(spark, input_folder)
        if name == dataset
    ]

    lines = read_deliveries(spark, input_folder, dataset)
    for delivery in deliveries:
        if stop_before is not None and delivery >= stop_before:
            break
        if not output.has(_completion_marker_path(delivery)):
            # The filter is pushed down to the scan, so only this delivery's files are read.
            predictions = _score_lines(lines.where(f"delivery = {delivery}"), detector)
            predictions.write.parquet(
                move_aside_existing(
                    spark, f"{output.path}/verdicts/delivery={delivery}"
                )
            )
            output.publish_json(_completion_marker_path(delivery), {"dataset": dataset})
    return read_finished_predictions(spark, output_folder)
