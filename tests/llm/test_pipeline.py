"""Test the five pipeline stages on injected cases and edge-case rows. All text is synthetic."""

from unittest import mock

import pytest

import corpus_pipeline
from cursorsift.sources.tables import small_table, stage_table
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FOOTER = "\n".join(random_text(n, 8) for n in (901, 902, 903))
QUESTION = random_text(904, 25)
CLEAN = [(100 + n, random_text(n, 20 + n)) for n in range(60)]
TOXIC = [(200 + n, f"{random_text(200 + n, 20 + 2 * n)} zyxq idiot") for n in range(30)]
PLANTED_DOCUMENTS = [
    (300, f"{random_text(300, 30)}\n{FOOTER}"),
    (301, f"{random_text(301, 30)}\n{FOOTER}"),
    (302, FOOTER),
    (303, random_text(303, 30)),
    (304, random_text(303, 30).capitalize()),
    (305, f"{random_text(305, 30)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN + TOXIC]
    tables = {
        "documents": make_documents(spark, CLEAN + TOXIC + PLANTED_DOCUMENTS),
        "labels": small_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": small_table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packed_sequences_reflect_all_filter_stages(spark, folder, word_ids):
    packed_df = corpus_pipeline.run(spark, folder)
    retained_rows = [
        *CLEAN,
        PLANTED_DOCUMENTS[0],
        (301, random_text(301, 30)),
        PLANTED_DOCUMENTS[3],
    ]
    expected = {doc_id: len(word_ids(text)) + 1 for doc_id, text in retained_rows}
    assert dict(tuples(packed_df.groupBy("doc_id").sum("length"))) == expected


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    first_stage = mock.Mock(
        side_effect=lambda spark, docs, sf_dir: docs.where("doc_id >= 300")
    )
    second_stage = mock.Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, str(tmp_path))

    second_stage.side_effect = lambda spark, docs, sf_dir: docs.where("doc_id < 302")
    assert (
        sorted(tuples(corpus_pipeline.run(spark, folder, str(tmp_path))))
        == PLANTED_DOCUMENTS[:2]
    )
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(EDGE_CASE_DOCUMENTS, {None, -9, 1, 4, 5, 6, 8}), ([], set())],
)
def test_filters_preserve_schema_on_edge_case_and_empty_inputs(
    spark, folder, rows, survivors
):
    null_columns = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    input_df = docs = with_clashing_columns(
        make_documents(spark, rows).selectExpr("*", *null_columns)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stage_table(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == survivors
