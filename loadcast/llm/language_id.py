"""Language identification using a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language has several centroids, so different registers, scripts or spellings are not averaged together. A text is
rejected when it is much further from the nearest centroid than expected for a text of that length and language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadcast.llm.batches import expand_counts, slice_by_text_bytes

UNDETERMINED = "und"

# Limits the size of the model sent to every task.
MAX_LANGUAGES = 256

# Bigrams and trigrams are mapped to 2 ** 15 features with Knuth's multiplicative hash, `_STEP` characters at a time.
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_STEP = 1 << 20

_KMEANS_ITERATIONS = 20

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_NGRAM_COUNTS_TYPE = pa.struct(
    {"features": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `centroids` has one row per feature and one unit-length column per entry in `languages`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    def sampling_noise(self) -> np.ndarray:
        """Return k per centroid, such that a random sample of n of its n-grams scores about `(1 + k / n) ** -0.5`."""
        return (self.idf @ self.centroids) * ((1 / self.idf) @ self.centroids)


class _NgramCounter:
    """Counts hashed n-grams after lowercasing the text and collapsing each run of non-letters into one separator."""

    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(
            np.arange(0x110000, dtype="<u4").view("<U1")
        )

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le"), "<u4"
        )
        is_letter = self._is_letter.take(code_points)
        code_points = (code_points * is_letter)[
            is_letter | np.concatenate([[True], is_letter[:-1]])
        ]
        counts = np.bincount(
            self._hashes(code_points[: _STEP + 2]), minlength=_NUM_FEATURES
        )
        for start in range(_STEP, len(code_points), _STEP):
            counts += np.bincount(
                self._hashes(code_points[start : start + _STEP + 2]),
                minlength=_NUM_FEATURES,
            )
        features = np.flatnonzero(counts != 0)
        return features, counts[features]

    @staticmethod
    def _hashes(code_points: np.ndarray) -> np.ndarray:
        bigrams = (
            (code_points[:-1] + 1) * _HASH_MULTIPLIER + code_points[1:]
        ) * _HASH_MULTIPLIER
        trigrams = (bigrams[:-1] + code_points[2:]) * _HASH_MULTIPLIER
        return np.concatenate([bigrams[:_STEP], trigrams]) >> (32 - _FEATURE_BITS)


def fit_language_model(
    docs: DataFrame, centroids: int = 4, docs_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the `text` of rows with a non-null `lang`. Texts without letters are ignored.

    Document frequencies use all labelled rows, including duplicates. Each language's `centroids` are fitted on at most
    `docs_per_language` rows, sampled by a hash of `doc_id`. A cluster that is closer to another language than to its
    own is treated as mislabelled and dropped.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "doc_id", "text", col("lang").cast("string")
    )
    sample = _sample_per_language(
        labelled.where(col("text").rlike(r"\p{L}")), docs_per_language
    )
    idf = _inverse_document_frequency(labelled)

    @arrow_udf(from_arrow_type(_NGRAM_COUNTS_TYPE))
    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in _iter_text_batches(batches):
            yield pa.array([counter(text) for text in texts], _NGRAM_COUNTS_TYPE)

    def fit_clusters(rows: pa.Table) -> pa.Table:
        cluster_sums = _fit_spherical_kmeans(
            rows.sort_by("draw").combine_chunks(), idf, centroids
        )
        return pa.table(
            {
                "lang": [rows["lang"][0].as_py()] * len(cluster_sums),
                "total": list(cluster_sums),
            }
        )

    ngram_counts = sample.select(
        "lang", "draw", count_ngrams("text").alias("ngrams")
    ).select("lang", "draw", "ngrams.*")
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    training_set = ngram_counts.withColumn("place", sample_rank).where(
        col("place") <= docs_per_language
    )
    clusters = (
        training_set.groupBy("lang")
        .applyInArrow(fit_clusters, "lang string, total array<float>")
        .toArrow()
        .sort_by("lang")
    )
    return _build_model(clusters, idf)


def predict_language(
    text: Column | str, model: LanguageModel, min_fit: float = 0.4
) -> Column:
    """Return a struct of `lang_pred`, `score` (cosine similarity to the nearest centroid, 0 to 1) and `rejected`.

    A text is rejected if its score is below `min_fit` times the expected score for its length, but is still assigned
    the nearest language. Ties go to the language that sorts first. Null texts and texts without letters are rejected
    as `und` with score 0. A model with no languages also predicts `und` for all other texts, without rejecting them.
    """
    noise = model.sampling_noise()

    def predict(features: np.ndarray, counts: np.ndarray) -> tuple[str, float, bool]:
        if not len(features) or not model.languages:
            return UNDETERMINED, 0.0, not len(features)
        vector = counts * model.idf[features]
        cosines = (
            vector @ model.centroids.take(features, axis=0) / np.sqrt(vector @ vector)
        )
        nearest = cosines.argmax()
        expected = (1 + noise[nearest] / counts.sum()) ** -0.5
        return (
            model.languages[nearest],
            min(float(cosines[nearest]), 1.0),
            bool(cosines[nearest] < min_fit * expected),
        )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in _iter_text_batches(batches):
            yield pa.array(
                [predict(*counter(text)) for text in texts], _PREDICTION_TYPE
            )

    return classify(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float = 0.4
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row, including duplicates and rows with a null id."""
    return docs.select(
        "doc_id", predict_language("text", model, min_fit).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_fit: float = 0.4
) -> DataFrame:
    """Filter out the rows that `predict_language` rejects, without a shuffle."""
    return docs.where(~predict_language("text", model, min_fit)["rejected"])


def _iter_text_batches(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    return (
        texts[row_slice].to_pylist()
        for texts in batches
        for row_slice in slice_by_text_bytes(texts)
    )


def _sample_per_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample slightly over `docs_per_language` rows per language before any shuffle, adding the sampling key `draw`."""
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [
        when(col("lang") == lang, (1.2 * docs_per_language + 20) / n_docs)
        for lang, n_docs in lang_counts
    ]
    sample_key = (
        xxhash64("doc_id", when(col("doc_id").isNull(), col("text"))) / 2.0**64 + 0.5
    )
    return labelled.withColumn("draw", sample_key).where(
        col("draw") <= coalesce(*fractions, lit(0.0))
    )


def _inverse_document_frequency(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last feature holds the document count.
        counter = _NgramCounter()
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for texts in _iter_text_batches(batch["text"] for batch in batches):
            for features, _ in map(counter, texts):
                doc_freqs[features] += 1
                doc_freqs[_NUM_FEATURES] += len(features) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return 1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _fit_spherical_kmeans(
    rows: pa.Table, idf: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run spherical k-means with random-partition initialisation and return each cluster's sum of unit vectors."""
    features = rows["features"].chunk(0)
    counts = rows["counts"].chunk(0)
    active_features, columns = np.unique(
        features.flatten().to_numpy(), return_inverse=True
    )
    vectors = np.zeros((len(rows), len(active_features)), np.float32)
    vectors[expand_counts(features.value_lengths().to_numpy())[0], columns] = (
        counts.flatten().to_numpy() * idf[active_features][columns]
    )
    vectors = _normalise_rows(vectors)

    assignments = np.arange(len(rows)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        active_sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        assignments = (vectors @ _normalise_rows(active_sums).T).argmax(axis=1)
    cluster_sums = np.zeros((len(active_sums), _NUM_FEATURES), np.float32)
    cluster_sums[:, active_features] = active_sums
    return cluster_sums


def _build_model(clusters: pa.Table, idf: np.ndarray) -> LanguageModel:
    if not len(clusters):
        return LanguageModel(idf, np.zeros((_NUM_FEATURES, 0), np.float32), ())
    languages, lang_indices = np.unique(
        clusters["lang"].to_numpy(), return_inverse=True
    )
    cluster_sums = np.stack(clusters["total"].to_numpy())
    language_means = _normalise_rows(
        (np.arange(len(languages))[:, None] == lang_indices) @ cluster_sums
    )
    cosines = _normalise_rows(cluster_sums) @ language_means.T
    matches_label = np.isclose(
        cosines[np.arange(len(lang_indices)), lang_indices], cosines.max(axis=1)
    )
    centroids = np.ascontiguousarray(_normalise_rows(cluster_sums[matches_label]).T)
    return LanguageModel(idf, centroids, tuple(languages[lang_indices[matches_label]]))
