"""Test the string kernel against a set-based reference and the classifier on synthetic languages."""

import numpy as np
import pytest

from cursorsift.llm.language import (
    Landmarks,
    LanguageModel,
    fit_language_model,
    distinct_ngram_hashes,
)
from cursorsift.sources.tables import small_table
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

ALPHABETS = {
    "north": "abdeghiklmnoprstu",
    "south": "aeiouclnrsvz",
    "east": "абвгдеиклмно",
}


def char_ngrams(text: str) -> set[str]:
    padded = f" {' '.join(text.lower().split())} "
    return {padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)}


def make_labeled_texts(spark, rows):
    return with_clashing_columns(small_table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 30, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    rows += [rows[0]] * 200 + [
        (None, "unlabelled"),
        ("digits", "123"),
        ("nothing", None),
    ]
    return fit_language_model(
        make_labeled_texts(spark, rows), n_landmarks=30, max_texts_per_language=40
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    texts = ["Abab", "ba  ba\nb", "x", random_text(1, 12), random_text(2, 12)]
    landmarks = Landmarks([distinct_ngram_hashes(text, 3) for text in texts[1:]], 3)
    ngram_sets = [char_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets[1:]]
        for a in ngram_sets
    ]
    assert landmarks.kernel(texts) == pytest.approx(np.array(expected))


def test_ngram_hashing_does_not_truncate_long_text():
    assert set(distinct_ngram_hashes("ab " * 200_000 + "xyz", 3)) == set(
        distinct_ngram_hashes("ab ab xyz", 3)
    )


def test_predicts_language_of_unseen_texts(spark, model):
    interleaved_alphabets = enumerate([*ALPHABETS.values()] * 20)
    rows = [
        (n, random_text(500 + n, 20, alphabet)) for n, alphabet in interleaved_alphabets
    ]
    predictions = sorted(tuples(model.predict(make_documents(spark, rows))))
    assert model.languages == ("east", "north", "south")
    assert [lang for _, lang, _ in predictions] == [*ALPHABETS] * 20
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_save_overwrites_existing_model_and_preserves_predictions(
    spark, model, tmp_path
):
    docs = make_documents(
        spark,
        enumerate(
            [None, *(random_text(7, 9, alphabet) for alphabet in ALPHABETS.values())]
        ),
    )
    for original in (model, LanguageModel()):
        original.save(spark, str(tmp_path))
        loaded = LanguageModel.load(spark, str(tmp_path))
        assert_same_rows(tuples(loaded.predict(docs)), tuples(original.predict(docs)))


def test_prediction_does_not_shuffle(spark, model):
    assert "Exchange" not in get_physical_plan(
        model.predict(spark.sql("SELECT 1 AS doc_id, 'a' AS text"))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    predictions = tuples(
        model.predict(with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS)))
    )
    undetermined = [row for row in predictions if row[1] == "und"]
    assert_same_rows(
        undetermined, [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4, None)]
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert len({row[1:] for row in predictions if row[0] in (7, -9)}) == 1
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_fits_on_single_long_example(spark):
    single_example_model = fit_language_model(
        make_labeled_texts(spark, [("north", LONG_TEXT)])
    )
    assert (
        tuples(single_example_model.predict(make_documents(spark, [(1, "word")])))[0][1]
        == "north"
    )


def test_handles_empty_inputs(spark, model):
    assert model.predict(make_documents(spark, [])).isEmpty()
    untrained = fit_language_model(make_labeled_texts(spark, []))
    assert tuples(untrained.predict(make_documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0)
    ]
