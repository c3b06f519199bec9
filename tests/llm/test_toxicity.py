"""Test toxicity feature values and model scores on unseen texts. All abusive text is synthetic."""

import numpy as np
import pytest

from cursorsift.llm.toxicity import ToxicityModel, fit_toxicity_model
from cursorsift.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    TokenizedTexts,
    dense_features,
)
from cursorsift.sources.tables import small_table
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.llm.corpus import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def make_labels(spark, rows):
    return with_clashing_columns(small_table(spark, rows, "doc_id long, toxic int"))


def example(n: int) -> str:
    """Generate the nth sample text. Every fourth has unique synthetic slurs that share a stem."""
    slurs = (
        [f"zyxq{suffix}" for suffix in random_text(-n, 2).split()] if n % 4 == 0 else []
    )
    return " ".join([random_text(n, 10 + n % 50), *slurs])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(100 + n, example(n)) for n in range(400)] + EDGE_CASE_DOCUMENTS
    )
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)]
    labels += [(100, 0), (None, 1), (1, 1), (2, 1), (4, None), (6, 7), (9999, 1)]
    return fit_toxicity_model(
        with_clashing_columns(docs), make_labels(spark, labels), 350, n_trees=5
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(TokenizedTexts(["grumbo"]).terms()[0], np.array([0.8]))
    texts = ["You 1d10t!! SOOO bad a b c d e grumbo", "you", ""]
    toxic_features, _, empty_features = (
        dict(zip(FEATURES, row)) for row in dense_features(texts, lexicon)
    )
    expected = {
        "word_top_weight": 0.8,
        "word_strong_density": 1 / 10,
        "insult_density": 1 / 10,
        "second_person_density": 1 / 10,
        "addressed_hit_share": 1 / 2,
        "capital_rate": 5 / 23,
        "exclamation_rate": 2 / 10,
        "look_alike_rate": 3 / 10,
        "stretched_letter_rate": 1 / 10,
    }
    assert {name: toxic_features[name] for name in expected} == pytest.approx(expected)
    assert not any(empty_features.values())


def test_detects_unseen_variants_of_learned_stem(spark, model):
    scores = tuples(
        model.score(make_documents(spark, [(n, example(n)) for n in range(1000, 1200)]))
    )
    assert np.mean([(score >= 0.3) == (n % 4 == 0) for n, score in scores]) >= 0.98
    assert all(0 <= score <= 1 for _, score in scores)


def test_save_overwrites_existing_model_and_preserves_scores(spark, model, tmp_path):
    docs = make_documents(spark, enumerate([None, *map(example, range(1000, 1020))]))
    for original in (model, ToxicityModel(prior=1.0)):
        original.save(spark, str(tmp_path))
        loaded = ToxicityModel.load(spark, str(tmp_path))
        assert_same_rows(tuples(loaded.score(docs)), tuples(original.score(docs)))


def test_load_rejects_model_with_mismatched_features(spark, tmp_path, monkeypatch):
    ToxicityModel(prior=0.0).save(spark, str(tmp_path))
    monkeypatch.setattr("cursorsift.llm.toxicity.FEATURES", FEATURES[::-1])
    with pytest.raises(ValueError, match="other features"):
        ToxicityModel.load(spark, str(tmp_path))


def test_filter_runs_in_single_pass_without_shuffle(spark, model):
    plan = get_physical_plan(
        model.drop_toxic(spark.range(1).selectExpr("string(id) AS text"), 0.3)
    )
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    toxic_rows = [(None, example(0)), (30, f"{LONG_TEXT} {'zyxqa ' * 9000}")]
    docs = with_clashing_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
    )
    scores = tuples(model.score(docs))
    assert_same_rows(
        [row[:1] for row in scores],
        [row[:1] for row in EDGE_CASE_DOCUMENTS + toxic_rows],
    )
    assert dict(scores)[1] == dict(scores)[2]
    clean_rows = [(*row, *CLASHING_NAMES) for row in EDGE_CASE_DOCUMENTS]
    assert_same_rows(tuples(model.drop_toxic(docs, 0.3)), clean_rows)


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], [0.0, 0.0]), ([(1, 1)], [1.0, 1.0]), ([(1, 1), (2, 0)], [1.0, 0.0])],
)
def test_fits_with_few_or_no_labels(spark, marks, expected):
    docs = make_documents(spark, [(1, "YOU idiot!"), (2, "a pleasant day to all")])
    scores = fit_toxicity_model(docs, make_labels(spark, marks), n_trees=3).score(docs)
    # Allow a tolerance: 1% of the score is the tree ensemble's output, which is never exactly 0 or 1.
    assert [score for _, score in sorted(tuples(scores))] == pytest.approx(
        expected, abs=0.005
    )


def test_handles_empty_input(spark, model):
    assert model.score(make_documents(spark, [])).isEmpty()
