"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits several centroids per language, since short and long texts, or different scripts, form
separate clusters. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is well below that of the centroid's own examples.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.llm.corpus import decodable_text, document_id
from claimhouse.llm.tasks import ColumnBatch, map_batches, map_groups, map_partitions
from claimhouse.operators.skew import join_small_table
from claimhouse.runtime.scratch import materialize

UNDETERMINED = "und"

# Caps the size of the broadcast model at 256 MB.
MAX_CENTROIDS = 2048

_DIMENSION_BITS = 15
_DIMENSIONS = 2**_DIMENSION_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_OVERSAMPLE_MARGIN = 50

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a language identification model.

    Document frequencies use all labelled texts. Each language's centroids are fitted to at most
    ``examples_per_language`` distinct texts, sampled by hash. A centroid's rejection threshold is
    ``rejection_ratio`` times the 1st percentile of its examples' cosine similarities.
    """

    examples_per_language: int = 1000
    centroids_per_language: int = 4
    iterations: int = 10
    rejection_ratio: float = 0.75


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with a language and a rejection threshold for each column of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_cosines: np.ndarray

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether it is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        dimensions, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(dimensions, axis=0)
        nearest = int(similarities.argmax())
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, bool(score < self.least_cosines[nearest])


def fit_language_model(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to the rows with a non-null ``lang`` and at least one letter in ``text``.

    Other columns are ignored. If no rows qualify, the model classifies every text as undetermined.
    """
    examples = labelled_df.select(
        F.col("lang").cast("string"), decodable_text()
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(examples)
    vectors_df = map_batches(
        _sample_per_language(examples, training.examples_per_language),
        partial(_vectorize, idf),
        "lang string, draw long, dimensions array<int>, weights array<float>",
    )
    schema = "lang string, number int, centroid array<float>, least_cosine float"
    clusters_df = map_groups(
        vectors_df, ["lang"], partial(_fit_centroids, training), schema
    )
    fitted = clusters_df.orderBy("lang", "number").limit(MAX_CENTROIDS + 1).toArrow()
    if len(fitted) > MAX_CENTROIDS:
        raise ValueError(
            f"The languages need more than {MAX_CENTROIDS} centroids together"
        )
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _DIMENSIONS)
    )
    languages = tuple(fitted["lang"].to_pylist())
    return LanguageModel(
        idf, centroids.T.copy(), languages, fitted["least_cosine"].to_numpy()
    )


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``language``, cosine ``score`` and ``rejected`` flag.

    The prediction uses the full text and no other column. Null texts and texts without letters are
    rejected as ``UNDETERMINED`` with score 0. Ties go to the language that sorts first. Duplicate
    rows are preserved, and empty input produces empty output.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        documents_df.select(document_id(), decodable_text()),
        partial(_classify, broadcast_model),
        "doc_id long, language string, score double, rejected boolean",
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    partial_counts_df = map_partitions(
        examples.select("text"), _count_document_frequencies, "cell int, texts long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(_DIMENSIONS + 1)
    counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the lowest hashes.

    Hashes are uniform, so a language's distinct count gives a hash cutoff that keeps about twice
    the sample size. Only those rows are shuffled and ranked, however many texts the language has.
    """
    hashed_df = examples.withColumn("draw", F.xxhash64("lang", "text"))
    counts_df = materialize(
        hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        join_small_table(hashed_df, counts_df, "lang", "inner")
        .filter(expected_rank <= 2 * sample_size + _OVERSAMPLE_MARGIN)
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size)
        .select(*hashed_df.columns)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield each dimension's document frequency, with the document count at an extra last index."""
    counts = np.zeros(_DIMENSIONS + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for text in batch["text"].to_pylist():
            counts[
                _hash_ngrams(text)
            ] += 1  # Duplicate indices are incremented only once.
    nonzero = np.flatnonzero(counts)
    yield {"cell": nonzero, "texts": counts[nonzero]}


def _vectorize(idf: np.ndarray, batch: pa.RecordBatch) -> ColumnBatch:
    dimensions, weights = zip(
        *(_tfidf_vector(text, idf) for text in batch["text"].to_pylist())
    )
    return {
        "lang": batch["lang"],
        "draw": batch["draw"],
        "dimensions": [indices.astype(np.int32) for indices in dimensions],
        "weights": weights,
    }


def _fit_centroids(training: TrainingConfig, examples: pa.Table) -> ColumnBatch:
    """Run spherical k-means for one language, initialized from its lowest-hash examples."""
    examples = examples.sort_by("draw")
    columns = examples["dimensions"], examples["weights"]
    vectors = [
        (d.values.to_numpy(), w.values.to_numpy())
        for d, w in zip(*columns, strict=True)
    ]
    assignments = np.arange(min(training.centroids_per_language, len(vectors)))
    for _ in range(max(training.iterations, 1)):
        centroids = _compute_centroids(vectors, assignments)
        similarities = np.array([w @ centroids.take(d, axis=0) for d, w in vectors])
        assignments, prev_assignments = similarities.argmax(axis=1), assignments
        if np.array_equal(assignments, prev_assignments):
            break
    cluster_ids = np.unique(assignments)
    first_percentiles = [
        np.quantile(similarities[assignments == i, i], 0.01) for i in cluster_ids
    ]
    return {
        "lang": examples["lang"][: len(cluster_ids)],
        "number": cluster_ids,
        "centroid": list(centroids.T[cluster_ids]),
        "least_cosine": training.rejection_ratio
        * np.array(first_percentiles, np.float32),
    }


def _compute_centroids(
    vectors: list[_SparseVector], assignments: np.ndarray
) -> np.ndarray:
    sums = np.zeros((_DIMENSIONS, assignments.max() + 1), np.float32)
    for (dimensions, weights), cluster in zip(vectors, assignments):
        sums[dimensions, cluster] += weights
    return sums / np.maximum(np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny)


def _classify(model: Broadcast[LanguageModel], batch: pa.RecordBatch) -> ColumnBatch:
    language, score, rejected = zip(
        *map(model.value.classify, batch["text"].to_pylist())
    )
    return {
        "doc_id": batch["doc_id"],
        "language": language,
        "score": score,
        "rejected": rejected,
    }


def _tfidf_vector(text: str, idf: np.ndarray) -> _SparseVector:
    counts = np.bincount(_hash_ngrams(text))
    dimensions = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[dimensions].astype(np.float32))) * idf[dimensions]
    return dimensions, weights / np.sqrt(weights @ weights)


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash each character n-gram of the text's lowercased, single-spaced words to a dimension."""
    symbols = _build_letter_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    symbols = symbols[keep_mask]
    hashes = [symbols * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + symbols[offset:]) * _HASH_MULTIPLIER)
    return (np.concatenate(hashes) >> 32 - _DIMENSION_BITS).astype(np.intp)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase and all else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
