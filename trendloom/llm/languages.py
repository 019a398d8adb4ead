"""Identify languages by comparing TF-IDF vectors of byte n-grams against several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    flatten_lists,
    to_utf8_buffers,
)
from trendloom.llm.fitting import lot
from trendloom.llm.tasks import (
    Columns,
    map_batches,
    iter_chunks,
    sanitise_text,
    with_computed_columns,
)
from trendloom.llm.words import alphanumeric, is_one_of
from trendloom.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
NUM_FEATURES = 2**14

# Caps the size of the model sent to the executors at 64 MB.
MAX_CENTROIDS = 1000

# Multiplier for Fibonacci hashing.
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_MAX_NGRAM_LENGTH = 4
_SPACE_BYTE = ord(" ")
_TEXTS_PER_MATRIX = 32
_COUNT_CHUNK_BYTES = 2**19
_EXAMPLES_PER_CENTROID = 25
_CLUSTERING_STEPS = 10


def term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of square-rooted n-gram counts, one row per text, hashed into `NUM_FEATURES` columns.

    N-grams are 2 to 4 bytes of a lower-cased word padded with a space on each side.
    """
    for batch_start in range(0, len(texts), _TEXTS_PER_MATRIX):
        batch = pc.utf8_lower(texts.slice(batch_start, _TEXTS_PER_MATRIX))
        content, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(" ", batch, " " * _MAX_NGRAM_LENGTH, "")
        )
        is_letter = alphanumeric(content) & ~is_one_of(content, digits)
        content = np.where(is_letter, content, _SPACE_BYTE)
        counts = np.zeros(len(batch) * NUM_FEATURES, np.float32)
        for start in range(0, len(content), _COUNT_CHUNK_BYTES):
            counts += np.bincount(
                _ngram_matrix_indices(content, offsets, start), minlength=len(counts)
            )
        yield np.sqrt(counts, out=counts).reshape(-1, NUM_FEATURES)


def _ngram_matrix_indices(
    content: np.ndarray, offsets: np.ndarray, start: int
) -> np.ndarray:
    """Return the flat document-term matrix index of each n-gram that begins in the byte chunk at `start`."""
    content = content[start : start + _COUNT_CHUNK_BYTES + _MAX_NGRAM_LENGTH]
    indices = []
    is_letter = content != _SPACE_BYTE
    row_offsets = (
        offsets_to_segment_ids(np.clip(offsets - start, 0, len(content))) * NUM_FEATURES
    )
    starts = np.flatnonzero((is_letter[:-1] | is_letter[1:])[:_COUNT_CHUNK_BYTES])
    ngrams = content[starts].astype(np.uint32)
    for step in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams << np.uint32(8) | content[starts + step]
        indices.append(
            row_offsets[starts]
            + ngrams * _GOLDEN_RATIO // np.uint32(2**32 // NUM_FEATURES)
        )
        within_word = is_letter[starts + step]
        starts = starts[within_word]
        ngrams = ngrams[within_word]
    return np.concatenate(indices)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with unit-norm TF-IDF `centroids`, each labelled with a language.

    Short texts are further from every centroid than long ones. For each centroid, `scatter` holds the coefficients
    a and b of 1 / cosine^2 = a + b / n, which gives the expected cosine similarity of a text with n distinct n-grams.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    scatter: np.ndarray
    rejection: float

    def predictions(self, texts: pa.Array) -> Columns:
        """Return each text's nearest language, its cosine similarity, and whether it is rejected as too low."""
        nearest = np.full(len(texts), -1)
        cosines = np.zeros(len(texts))
        expected = np.ones(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            parts = zip(
                *map(self._nearest, term_weights(texts.filter(has_letters))),
                strict=True,
            )
            nearest[has_letters], cosines[has_letters], expected[has_letters] = map(
                np.concatenate, parts
            )
        labels = np.array([*self.languages, UNDETERMINED], object)
        rejected = cosines < self.rejection * expected
        return {
            "nearest_language": labels[nearest],
            "score": np.clip(cosines, 0, 1),
            "rejected": rejected,
            "language": labels[np.where(rejected, -1, nearest)],
        }

    def _nearest(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights *= self.idf
        cosines = weights @ self.centroids.T / _lengths(weights)
        nearest = cosines.argmax(axis=1)
        intercept, slope = self.scatter[nearest].T
        return (
            nearest,
            cosines.max(axis=1),
            (intercept + slope / np.maximum((weights > 0).sum(axis=1), 1)) ** -0.5,
        )


@scratch_scope()
def fit_languages(
    examples: DataFrame,
    centroids: int = 4,
    max_examples: int = 1000,
    rejection: float = 0.6,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter. Duplicate rows count each time.

    Document frequencies are computed over all of these rows. Each language's `centroids` are fitted on at most
    `max_examples` of its texts, and languages with few texts get fewer centroids. A prediction is rejected if its
    cosine similarity is below `rejection` times the expected similarity for a text of that length.
    """
    labelled = examples.select(
        F.col(label).cast("string").alias("language"), sanitise_text(text).alias("text")
    )
    labelled = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = stage(
        labelled.groupBy("language").agg(F.approx_count_distinct("text").alias("texts"))
    )
    if counts.rows * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{counts.rows} languages with {centroids} centroids each exceed {MAX_CENTROIDS} centroids."
        )
    idf = _compute_idf(labelled)

    presample = labelled.join(F.broadcast(counts.frame), "language").withColumn(
        "lot", lot("text")
    )
    presample = presample.filter(
        F.col("lot") * F.col("texts") < 1.2 * max_examples + 20
    ).select("language", "lot", "text")
    rank = F.row_number().over(Window.partitionBy("language").orderBy("lot"))
    sample = (
        presample.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= max_examples)
    )
    vectors = with_computed_columns(
        sample,
        F.col("text"),
        _sparse_weights,
        "features array<int>, weights array<float>",
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(
            group.sort_by("place").combine_chunks().to_batches()[0], idf, centroids
        )

    schema = "language string, number long, centroid array<float>, constant double, slope double"
    fitted = (
        vectors.drop("text")
        .groupBy("language")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
    )
    fitted = fitted.sort_by([("language", "ascending"), ("number", "ascending")])
    centroid_matrix = flatten_lists(fitted["centroid"].combine_chunks())[0].reshape(
        -1, NUM_FEATURES
    )
    scatter = np.column_stack(
        [fitted["constant"].to_numpy(), fitted["slope"].to_numpy()]
    )
    return LanguageModel(
        idf, fitted["language"].to_pylist(), centroid_matrix, scatter, rejection
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite the columns `nearest_language`, `score` (cosine similarity), `rejected` and `language`.

    `language` is the nearest language, or `und` if rejected. Both language columns are `und`, with a score of 0,
    if the text is null or has no letters, or if the model has no languages. Ties are broken alphabetically.
    """
    schema = "nearest_language string, score double, rejected boolean, language string"
    return with_computed_columns(docs, sanitise_text(text), model.predictions, schema)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"), _count_document_frequencies, "feature int, texts long"
    )
    doc_frequencies = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[doc_frequencies["feature"].to_numpy()] = doc_frequencies["texts"].to_numpy()
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the texts containing each feature in a partition. An extra final feature holds the total text count."""
    counts = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in iter_chunks(batch["text"].cast(pa.string())):
            for weights in term_weights(texts):
                counts[:-1] += (weights > 0).sum(axis=0, dtype=np.uint8)
    yield {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}


def _sparse_weights(texts: pa.Array) -> Columns:
    parts = [
        ((dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0])
        for dense in term_weights(texts)
    ]
    counts, features, weights = map(np.concatenate, zip(*parts, strict=True))
    return {
        "features": lists(lengths_to_offsets(counts), features),
        "weights": lists(lengths_to_offsets(counts), weights),
    }


def _fit_spherical_kmeans(
    examples: pa.RecordBatch, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised with round-robin cluster assignments."""
    features, offsets = flatten_lists(examples["features"])
    vectors = np.zeros((len(examples), NUM_FEATURES), np.float32)
    vectors[offsets_to_segment_ids(offsets), features] = (
        flatten_lists(examples["weights"])[0] * idf[features]
    )
    vectors /= _lengths(vectors)
    clusters = np.arange(len(vectors)) % max(
        1, min(max_clusters, len(vectors) // _EXAMPLES_PER_CENTROID)
    )
    for _ in range(_CLUSTERING_STEPS):
        sums = (np.unique(clusters)[:, None] == clusters).astype(np.float32) @ vectors
        centroids = sums / _lengths(sums)
        cosines = vectors @ centroids.T
        clusters = cosines.argmax(axis=1)

    squared_cosines = cosines.max(axis=1).astype(np.float64) ** 2
    design_matrix = np.column_stack(
        [squared_cosines, squared_cosines / np.maximum(np.diff(offsets), 1)]
    )
    intercept, slope = np.maximum(
        np.linalg.lstsq(design_matrix, np.ones(len(design_matrix)))[0], [1, 0]
    )
    num_centroids = len(centroids)
    return pa.table(
        {
            "language": pa.repeat(examples["language"][0], num_centroids),
            "number": np.arange(num_centroids),
            "centroid": lists(
                np.arange(num_centroids + 1) * NUM_FEATURES, centroids.ravel()
            ),
            "constant": np.full(num_centroids, intercept),
            "slope": np.full(num_centroids, slope),
        }
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12)[:, None]
