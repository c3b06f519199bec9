"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Abusive language varies by language and community, so the lexicon is learned from the labels.
Training features use out-of-fold lexicons to prevent target leakage. Held-out folds are used for
calibration. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, greatest, lit, xxhash64

from cursorsift.llm.batches import (
    SANITIZED_TEXT,
    split_batches,
    list_array,
    broadcast_by_value,
    text_slices,
)
from cursorsift.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    TokenizedTexts,
    dense_features,
)
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import lookup_join
from cursorsift.sources.storage import Folder, materialize, move_aside_existing
from cursorsift.sources.tables import small_table, stage_table, write_table

_METADATA_FILE = "toxicity.json"
_FOLDS = 8
_CALIBRATION_FOLDS = 2
_FITTING_TASKS = 4
_EXAMPLES_PER_FILE = 2000
# Abusive terms tend to repeat within a text. Cap the count so no single text dominates a weight.
_MAX_TERM_FREQUENCY = 4
# Isotonic calibration creates ties. Blend in this fraction of the raw score to preserve ranking.
_UNCALIBRATED_FRACTION = 0.01
# Term frequency columns, one per fold and label.
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by ``fit_toxicity_model``. Always predicts ``prior`` if ``trees`` is None."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def _scored(self, docs: DataFrame) -> DataFrame:
        input_df = docs.selectExpr(
            "struct(*) AS row", f"{SANITIZED_TEXT} AS text", "0 AS fold"
        )
        if self.trees is None:
            return input_df.select("row", lit(self.prior).alias("score"))
        margins = _with_margin(_with_features(input_df, [self.lexicon]), self.trees)
        calibrated = col("calibrated")
        raw = vector_to_array("probability")[1]
        score = calibrated + _UNCALIBRATED_FRACTION * (raw - calibrated)
        return self.calibration.transform(margins).select("row", score.alias("score"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) per row, where score is the probability that the text is toxic.

        The score depends only on the full text, so identical texts get the same score. Null text
        is treated as empty and has no toxicity signal. Duplicate rows and null ids are preserved,
        empty input returns no rows, and other columns are ignored.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their original columns."""
        return self._scored(docs).where(col("score") < threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory so later runs can score without the training data."""
        folder = Folder(spark, path)
        # Metadata is written last so that an interrupted save cannot be loaded.
        folder.set_aside(_METADATA_FILE)
        has_trees = self.trees is not None
        if has_trees:
            terms = small_table(
                spark, self.lexicon.entries(), "term long, weight double"
            )
            write_table(terms.coalesce(1), f"{path}/lexicon")
            self.trees.save(move_aside_existing(spark, f"{path}/trees"))
            self.calibration.save(move_aside_existing(spark, f"{path}/calibration"))
        metadata = {"prior": self.prior, "features": FEATURES, "has_trees": has_trees}
        folder.publish_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """The model that ``save`` wrote. One that was fitted on other features is refused."""
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        if tuple(metadata["features"]) != FEATURES:
            raise ValueError(f"the model in {path} was fitted on other features")
        if not metadata["has_trees"]:
            return cls(metadata["prior"])
        terms = spark.read.parquet(f"{path}/lexicon").toArrow()
        return cls(
            metadata["prior"],
            Lexicon(terms["term"].to_numpy(), terms["weight"].to_numpy()),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def _with_features(df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Replace ``text`` with a ``features`` vector, using the lexicon for each row's ``fold``."""
    broadcast_lexicons = broadcast_by_value(df.sparkSession, lexicons)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for row_slice in text_slices(texts, 2**18 * len(broadcast_lexicons.value)):
            slice_folds = folds[row_slice].to_numpy()
            for fold in np.unique(slice_folds):
                indices = row_slice.start + np.flatnonzero(slice_folds == fold)
                fold_texts = texts.take(indices).to_pylist()
                features[indices] = dense_features(
                    fold_texts, broadcast_lexicons.value[fold]
                )
        return list_array(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    return df.withColumn(
        "features", array_to_vector(extract_features("text", "fold"))
    ).drop("text")


def _with_margin(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled ids and return distinct (text, label, draw, fold) rows."""
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = summarize(valid_labels, ["doc_id"], label="max(int(toxic))")
    sampled = materialize(doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.selectExpr("doc_id", f"{SANITIZED_TEXT} AS text").where("text != ''")
    examples = (
        lookup_join(texts, sampled, ["doc_id"], "text")
        .select("text", "label")
        .distinct()
    )
    hashed = derive(
        examples, draw="xxhash64(text)", fold=f"int(pmod(xxhash64(text), {_FOLDS}))"
    )
    return stage_table(
        hashed.coalesce(limit // _EXAMPLES_PER_FILE + 1), "toxicity-examples"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts by fold and label for each batch."""
    for batch in split_batches(batches, 2**19):
        tokenized = TokenizedTexts(batch["text"].to_pylist())
        text_indices = np.repeat(
            np.arange(len(batch)), np.diff(tokenized.words.offsets)
        )
        column_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for hashes in tokenized.terms():
            codes, terms = pd.factorize(hashes)
            pairs, frequencies = np.unique(
                text_indices << 32 | codes, return_counts=True
            )
            bins = column_indices[pairs >> 32] * len(terms) + (pairs & 0xFFFFFFFF)
            repeated_bins = np.repeat(
                bins, np.minimum(frequencies, _MAX_TERM_FREQUENCY)
            )
            counts = np.bincount(
                repeated_bins, minlength=len(_COUNT_COLUMNS) * len(terms)
            )
            yield pa.record_batch(
                [terms, *np.split(counts, len(_COUNT_COLUMNS))],
                ["term", *_COUNT_COLUMNS],
            )


def _term_weight(folds: list[int], prior: float) -> str:
    """Build a SQL expression for how far a term's toxic rate exceeds the prior, scaled to [0, 1].

    The rate is estimated by the lower bound of the Wilson score interval with z = 2.
    """
    toxic, clean = (
        f"({' + '.join(f'{label}_{fold}' for fold in folds)})"
        for label in ("toxic", "clean")
    )
    error_term = f"2 * sqrt({toxic} * {clean} / ({toxic} + {clean}) + 1)"
    lower_bound = f"({toxic} + 2 - {error_term}) / ({toxic} + {clean} + 4)"
    return (
        f"if({toxic} < 2, 0D, greatest(({lower_bound} - {prior}D) / {1 - prior}D, 0D))"
    )


def _fit_lexicons(examples: DataFrame, prior: float, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    schema = ", ".join(f"{name} long" for name in ("term", *_COUNT_COLUMNS))
    partial_counts = examples.mapInArrow(_count_terms, schema)
    counts = summarize(
        partial_counts, ["term"], **{name: f"sum({name})" for name in _COUNT_COLUMNS}
    )
    weight_exprs = {
        f"without_{held_out}": _term_weight(
            [fold for fold in range(_FOLDS) if fold != held_out], prior
        )
        for held_out in range(_FOLDS + 1)
    }
    weights = derive(counts, **weight_exprs).select("term", *weight_exprs)
    max_weight = greatest(*weight_exprs)
    table = (
        weights.where(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return [
        Lexicon(table["term"].to_numpy(), table[name].to_numpy())
        for name in weight_exprs
    ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Up to ``max_examples`` labelled ids are sampled by hash, and their texts are deduplicated. The
    lexicon keeps the top ``max_terms`` terms by weight. Null ids, invalid labels and null or empty
    texts are ignored, and an id with conflicting labels is treated as toxic. With only one class,
    the model always predicts that class; with no examples, it always predicts 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    is_calibration = col("fold") < _CALIBRATION_FOLDS
    counts = examples.groupBy(is_calibration, "label").count().collect()
    prior = sum(n for _, label, n in counts if label) / max(
        sum(n for *_, n in counts), 1
    )
    if prior in (0, 1):
        return ToxicityModel(prior)

    *fold_lexicons, lexicon = _fit_lexicons(examples, prior, max_terms)
    # Fixed partitioning makes training reproducible, and few tasks keep its many short jobs cheap.
    partitioned = _with_features(examples, fold_lexicons).repartition(
        _FITTING_TASKS, "draw"
    )
    features = materialize(
        partitioned.coalesce(_FITTING_TASKS).sortWithinPartitions("draw", "label")
    )
    train_df = calibration_df = features
    # Split only if both splits contain both classes; otherwise train and calibrate on all rows.
    if len(counts) == 4:
        train_df = features.where(~is_calibration)
        calibration_df = features.where(is_calibration)

    booster = GBTClassifier(
        maxIter=n_trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=42
    )
    trees = booster.setFeatureSubsetStrategy("0.5").fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="calibrated")
    return ToxicityModel(
        prior, lexicon, trees, isotonic.fit(_with_margin(calibration_df, trees))
    )
