"""Language identification with a string kernel (Ionescu, Popescu and Cahill 2016).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that self-similarity is 1. The Nystroem approximation represents each
text by its kernel values against a few landmark texts, and one-vs-rest kernel ridge regression is
fitted on those features. Tasks accumulate the normal equations, so the driver only solves a
landmarks-by-landmarks system. Prediction is a scan with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from cursorsift.llm.batches import SANITIZED_TEXT, split_batches, broadcast_by_value
from cursorsift.llm.words import code_points
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import lookup_join
from cursorsift.sources.storage import Folder, materialize
from cursorsift.sources.tables import small_table, write_table

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 20
_CHARACTERS_PER_CHUNK = 2**18
_TEXTS_PER_BATCH = 128
_NGRAMS_PER_BATCH = 2**13
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_METADATA_FILE = "language.json"
_LANDMARKS_SCHEMA = "number int, grams binary, weights array<double>"


def distinct_ngram_hashes(text: str, max_gram: int) -> np.ndarray:
    """Return the full text's sorted, distinct n-gram hashes, normalizing case and whitespace."""
    codes = code_points(f" {' '.join(text.lower().split())} ")
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(codes), _CHARACTERS_PER_CHUNK):
        chunk = codes[start : start + _CHARACTERS_PER_CHUNK + max_gram - 1].astype(
            np.uint64
        )
        hashes = np.zeros(len(chunk) + 1, np.uint64)
        hash_arrays = [unique_hashes]
        for offset in range(max_gram):
            hashes = (hashes[:-1] + chunk[offset:]) * _GOLDEN_RATIO
            hash_arrays.append((hashes >> 64 - _NGRAM_HASH_BITS).astype(np.uint32))
        ngrams = np.sort(np.concatenate(hash_arrays))
        unique_hashes = ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]
    return unique_hashes


class Landmarks:
    """A bit-packed presence matrix of n-grams by landmark texts."""

    def __init__(self, ngram_sets: Sequence[np.ndarray], max_gram: int):
        self.max_gram = max_gram
        self._norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        vocabulary = np.unique(np.concatenate(ngram_sets))
        # Row 0 is reserved for out-of-vocabulary n-grams.
        self._row_of_gram = np.zeros(2**_NGRAM_HASH_BITS, np.int32)
        self._row_of_gram[vocabulary] = 1 + np.arange(len(vocabulary))
        self._bits = np.zeros(
            (1 + len(vocabulary), (len(ngram_sets) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self._bits[self._row_of_gram[ngrams], index // 8] |= 128 >> index % 8

    def gram_sets(self) -> list[np.ndarray]:
        """Reconstruct the original n-gram set of each landmark."""
        vocabulary = np.flatnonzero(self._row_of_gram).astype(np.uint32)
        indices = range(len(self._norms))
        return [
            vocabulary[(self._bits[1:, i // 8] & 128 >> i % 8) > 0] for i in indices
        ]

    def _block(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        sizes = [len(ngrams) for ngrams in ngram_sets]
        rows = self._row_of_gram[np.concatenate(ngram_sets)]
        is_used = np.zeros(len(self._bits), bool)
        is_used[rows] = True
        used_rows = np.flatnonzero(is_used)
        presence = np.zeros((len(sizes), len(used_rows)), bool)
        presence[
            np.repeat(np.arange(len(sizes)), sizes), (np.cumsum(is_used) - 1)[rows]
        ] = True

        shared_counts = np.zeros((len(sizes), len(self._norms)))
        for start in range(0, len(used_rows), _NGRAMS_PER_BATCH):
            chunk = slice(start, start + _NGRAMS_PER_BATCH)
            landmark_bits = np.unpackbits(
                self._bits[used_rows[chunk]], axis=1, count=len(self._norms)
            )
            shared_counts += presence[:, chunk].astype(
                np.float32
            ) @ landmark_bits.astype(np.float32)
        return shared_counts / np.outer(np.sqrt(sizes), self._norms)

    def kernel_of_grams(self, ngram_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the n-gram sets and the landmarks."""
        return np.vstack(
            [self._block(batch) for batch in batched(ngram_sets, _TEXTS_PER_BATCH)]
        )

    def kernel(self, texts: Iterable[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.kernel_of_grams(
            distinct_ngram_hashes(text, self.max_gram) for text in texts
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per landmark and one column per language."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def _classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        alpha_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if alpha_rows and self.languages:
            class_scores = (
                self.landmarks.kernel(texts[row] for row in alpha_rows) @ self.weights
            )
            labels[alpha_rows] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[alpha_rows] = class_scores.max(axis=1).clip(0, 1)
        return labels, scores

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score) for each row, based only on its full text.

        The score is the top language's fitted value, clipped to [0, 1]; ties go to the first
        language by name. Texts that are null or contain no letters get ``und`` with score 0, as do
        all texts if the model is empty. Duplicate rows and null ids are preserved, empty input
        produces no rows, and other columns are ignored.
        """
        broadcast_model = broadcast_by_value(docs.sparkSession, self)

        def classify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 2**21):
                labels, scores = broadcast_model.value._classify(
                    batch["text"].to_pylist()
                )
                predictions = {
                    "lang_pred": pa.array(labels, pa.string()),
                    "score": scores,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | predictions)

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT} AS text")
        return texts.mapInArrow(
            classify_partition, "doc_id long, lang_pred string, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder so that later runs can predict without the training data."""
        folder = Folder(spark, path)
        # The metadata is written last, so an interrupted save cannot be loaded.
        folder.set_aside(_METADATA_FILE)
        metadata = {"languages": self.languages}
        if self.languages:
            landmarks = enumerate(
                zip(self.landmarks.gram_sets(), self.weights.tolist())
            )
            rows = [
                (i, ngrams.astype("<u4").tobytes(), weights)
                for i, (ngrams, weights) in landmarks
            ]
            write_table(
                small_table(spark, rows, _LANDMARKS_SCHEMA).coalesce(1),
                f"{path}/landmarks",
            )
            metadata["max_gram"] = self.landmarks.max_gram
        folder.publish_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        if not metadata["languages"]:
            return cls()
        _, ngram_buffers, weights = zip(
            *sorted(spark.read.parquet(f"{path}/landmarks").collect())
        )
        landmarks = Landmarks(
            [np.frombuffer(buf, "<u4") for buf in ngram_buffers], metadata["max_gram"]
        )
        return cls(tuple(metadata["languages"]), landmarks, np.array(weights))


def _sample_examples(labelled_docs: DataFrame, per_language: int) -> DataFrame:
    """Sample slightly over ``per_language`` distinct texts per language as (lang, text, draw)."""
    valid_docs = labelled_docs.selectExpr(
        "string(lang) AS lang", f"{SANITIZED_TEXT} AS text"
    ).where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    keyed_docs = derive(valid_docs, draw=f"(xxhash64(lang, text) >>> 11) / {2**53}D")
    lang_counts = materialize(
        summarize(keyed_docs, ["lang"], texts="approx_count_distinct(draw)")
    )
    with_counts = lookup_join(keyed_docs, lang_counts, ["lang"], "draw")
    return materialize(
        with_counts.where(f"draw * texts < {1.2 * per_language}")
        .drop("texts")
        .distinct()
    )


def _collect_landmark_ngrams(
    examples: DataFrame, sample_keys: list[float], max_gram: int
) -> list[np.ndarray]:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = [
                distinct_ngram_hashes(text.as_py(), max_gram).tobytes()
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"draw": batch["draw"], "grams": pa.array(ngrams, pa.binary())}
            )

    landmark_docs = examples.where(examples.draw.isin(sample_keys))
    rows = landmark_docs.mapInArrow(
        extract_ngrams, "draw double, grams binary"
    ).collect()
    return [np.frombuffer(row.grams, np.uint32) for row in sorted(rows)]


def _compute_moments(
    examples: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``K'[K Y]`` from the examples' kernel matrix K and one-hot language labels Y."""
    broadcast_landmarks = broadcast_by_value(examples.sparkSession, landmarks)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in split_batches(batches, 2**21):
            kernel = broadcast_landmarks.value.kernel(batch["text"].to_pylist())
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == languages
            total = total + kernel.T @ np.hstack([kernel, targets])
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "part": total.ravel()}
            )

    # Each task emits a full matrix and the sample size is bounded, so cap the partition count.
    partial_sums = examples.coalesce(16).mapInArrow(
        accumulate_moments, "cell long, part double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return cells.sort_by("cell")["total"].to_numpy()


def fit_language_model(
    labelled_docs: DataFrame,
    max_gram: int = 4,
    n_landmarks: int = 256,
    ridge: float = 1e-2,
    max_texts_per_language: int = 2000,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns.

    Training uses at most ``max_texts_per_language`` distinct texts per language, sampled by hash,
    to avoid bias from duplicates or a dominant language. Landmarks are selected round-robin across
    languages, with at least one per language. Rows with no language or no letters are ignored.
    """
    sample = _sample_examples(labelled_docs, max_texts_per_language)
    keys_by_lang = defaultdict(list)
    for language, sample_key in sorted(sample.select("lang", "draw").collect()):
        if len(keys_by_lang[language]) < max_texts_per_language:
            keys_by_lang[language].append(sample_key)
    if not keys_by_lang:
        return LanguageModel()
    cutoffs = create_map(
        *(lit(x) for lang, keys in keys_by_lang.items() for x in (lang, keys[-1]))
    )
    examples = sample.where(sample.draw <= cutoffs[sample.lang])

    interleaved_keys = (
        key for key in chain(*zip_longest(*keys_by_lang.values())) if key is not None
    )
    landmark_keys = list(islice(interleaved_keys, max(n_landmarks, len(keys_by_lang))))
    ngram_sets = _collect_landmark_ngrams(examples, landmark_keys, max_gram)
    landmarks = Landmarks(ngram_sets, max_gram)
    n_features = len(ngram_sets)

    moments = _compute_moments(examples, landmarks, list(keys_by_lang)).reshape(
        n_features, -1
    )
    regularized = moments[:, :n_features] + ridge * landmarks.kernel_of_grams(
        ngram_sets
    )
    weights = np.linalg.lstsq(regularized, moments[:, n_features:], rcond=1e-12)[0]
    return LanguageModel(tuple(keys_by_lang), landmarks, weights)
