"""Command-line interface: ``python -m cursorsift.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cursorsift.llm import queries
from cursorsift.sources.tables import write_table

_COMMANDS = {
    "dedup-lines": queries.deduplicated_lines,
    "near-duplicates": queries.simhash_classes,
    "benchmark-overlaps": queries.benchmark_overlaps,
    "languages": queries.predicted_languages,
    "toxicity": queries.toxicity_scores,
    "count-tokens": queries.token_counts,
    "pack": queries.packed_pieces,
    "nearest": queries.nearest_embeddings,
}

# These commands also take an output path, where they write files in their own format.
_FILE_COMMANDS = {
    "token-files": queries.token_file_index,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on the input tables and write its ``result`` and any ``files``."""
    parser = argparse.ArgumentParser(
        prog="cursorsift.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=[*_COMMANDS, *_FILE_COMMANDS])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    query, input_folder, output_folder = vars(parser.parse_args(argv)).values()

    spark = (
        SparkSession.builder.appName(query)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if query in _FILE_COMMANDS:
        result = _FILE_COMMANDS[query](spark, input_folder, f"{output_folder}/files")
    else:
        result = _COMMANDS[query](spark, input_folder)
    write_table(result, f"{output_folder}/result").show()


if __name__ == "__main__":
    main()
