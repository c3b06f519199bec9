"""Command-line interface: ``python -m cursorsift COMMAND INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from cursorsift.jobs import (
    batch_scoring,
    detection,
    ingest,
    label_merge,
    profiling,
    promotion,
    reports,
    training,
)
from cursorsift.models.presets import FOREST, PRESETS
from cursorsift.plans.catalogue import all_queries
from cursorsift.sources.tables import write_table
from cursorsift.sources.verdicts import FORMATS
from cursorsift.streaming.jobs import STREAMS

# Each job takes a SparkSession first; its other parameters become CLI arguments of the same name.
_JOBS = {
    "detect": detection.detect,
    "detect-tuned": detection.detect_with_tuned_threshold,
    "detect-self-trained": detection.detect_with_self_training,
    "detect-files": detection.detect_in_files,
    "select-model": detection.select_model,
    "predict": detection.predict,
    "score-deliveries": batch_scoring.score_deliveries,
    "check": ingest.check_records,
    "ingest": ingest.ingest_files,
    "upsert": ingest.upsert_deliveries,
    "merge-reviews": label_merge.merge_reviews,
    "retrain": promotion.retrain_and_promote,
    "train": training.train_model,
    "validate": training.validate_model,
    "compare": training.compare_models,
    "stack": training.stack_models,
    "rank-features": training.rank_features,
    "weigh-families": training.weigh_families,
    "eliminate-features": training.eliminate_features,
    "tune-boosting": training.tune_boosting,
    "explain": training.explain_verdicts,
    "partial-dependence": training.partial_dependence,
    "explore": reports.explore_training_set,
    "project": profiling.project_features,
    "score-novelty": profiling.score_novelty,
    "cluster-styles": profiling.cluster_styles,
    "blend": reports.blend_scores,
    "score-submissions": reports.score_submissions,
    "score-flagged": reports.score_flagged_file,
    "vote": reports.vote_submissions,
    "export-verdicts": reports.export_detector_verdicts,
    "export-lines": reports.export_attempt_lines,
}

_OPTIONS = {
    "dataset": {"required": True, "help": "the data set to judge"},
    "preset": {"choices": PRESETS, "default": FOREST.name},
    "table_format": {"choices": FORMATS, "default": FORMATS[0]},
    "stop_before": {
        "type": int,
        "help": "leave this delivery and higher ones for a later run",
    },
    "every": {
        "help": "an interval such as '1 minute'; by default, stop once caught up"
    },
}


class _NamedPathsAction(argparse.Action):
    """Store paths as a dict keyed by file or directory stem, rejecting duplicate stems."""

    def __call__(self, parser, namespace, paths, option_string=None):
        paths_by_name = {PurePosixPath(path).stem: path for path in paths}
        if len(paths_by_name) < len(paths):
            parser.error("the inputs need different names")
        setattr(namespace, self.dest, paths_by_name)


def _run_query(
    spark: SparkSession, name: str, input_folder: str, output_folder: str
) -> DataFrame:
    """Run a predefined query on the input tables and write its output to ``result``."""
    return write_table(
        all_queries()[name](spark, input_folder), f"{output_folder}/result"
    )


def _run_stream(
    spark: SparkSession,
    name: str,
    input_folder: str,
    output_folder: str,
    every: str | None,
) -> DataFrame:
    """Run a streaming job, resuming from any previous run in the output folder."""
    return STREAMS[name](spark, input_folder, output_folder).run(every)


def _add_command(
    subparsers, command: str, job: Callable, names: Sequence[str] = ()
) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        command, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for argument in inspect.getfullargspec(job).args[1:]:
        if argument in _OPTIONS:
            parser.add_argument(f"--{argument.replace('_', '-')}", **_OPTIONS[argument])
        elif argument == "unlabeled_paths":
            parser.add_argument(argument, nargs="+", action=_NamedPathsAction)
        elif argument == "name":
            parser.add_argument(
                argument, choices=names, metavar="name", help=", ".join(names)
            )
        else:
            parser.add_argument(argument)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cursorsift", description="Tell human from machine pointer trajectories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, job in _JOBS.items():
        _add_command(subparsers, command, job)
    _add_command(subparsers, "stream", _run_stream, list(STREAMS))
    _add_command(subparsers, "query", _run_query, sorted(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if "preset" in arguments:
        arguments["preset"] = PRESETS[arguments["preset"]]
    builder = SparkSession.builder.appName("cursorsift").config(
        "spark.ui.enabled", "false"
    )
    job(builder.getOrCreate(), **arguments).show()
