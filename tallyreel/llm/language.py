"""Language identification by the nearest centroid of character n-gram vectors.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter n-grams. Each language
has several centroids, fitted with spherical k-means, to cover different scripts and styles. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below that of the language's training texts of the same size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyreel.llm.batches import map_rows, sanitize_text
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 25
# Short texts have few n-grams and score lower. Excerpts of these lengths calibrate the thresholds.
_EXCERPT_LENGTHS = (4, 16, 64, 256)
_LOW_QUANTILE = 0.05


class SparseVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each centroid, given one unit vector per column."""
        return self.weights @ centroids.take(self.features, axis=0)

    @property
    def size_class(self) -> int:
        return len(self.features).bit_length()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Each entry of ``languages`` corresponds to a column of ``centroids`` and a row of ``floors``.
    ``floors`` holds the minimum accepted cosine similarity for each text size class.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

        Texts are never truncated. A rejected text still reports its nearest language, and ties are
        broken by language name. A text that is null or has no letters is rejected as ``und`` with
        score 0. A model with no languages also predicts ``und`` for all other texts, but does not
        reject them.
        """
        field_names = ["lang_pred", "score", "rejected"]

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [self.guess(text.as_py()) for text in texts]
            return pa.array(
                predictions,
                pa.struct(zip(field_names, [pa.string(), pa.float64(), pa.bool_()])),
            )

        schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
        # Mark the UDF non-deterministic so Spark does not re-evaluate it inside a filter.
        return arrow_udf(predict_batch, schema).asNondeterministic()(
            sanitize_text(text)
        )

    def guess(self, text: str) -> tuple[str, float, bool]:
        vector = tf_idf(text, self.idf)
        if not len(vector.features) or not self.languages:
            return UNDETERMINED, 0.0, not len(vector.features)
        similarities = vector.cosines(self.centroids)
        best = similarities.argmax()
        rejected = similarities[best] < self.floors[best, vector.size_class]
        return self.languages[best], min(float(similarities[best]), 1.0), bool(rejected)


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in the text.

    Document frequencies use all of those rows. Centroids are fitted on a hash-based sample of at
    most ``sample_per_language`` distinct texts, so duplicates carry no extra weight. The rejection
    threshold is ``tolerance`` times the 5th percentile of cosine similarity for the language and
    size class. To bound the model size, more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    labelled = docs.select(
        col(lang).alias("lang"), sanitize_text(text).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    keyed_docs = labelled.withColumn("key", xxhash64("lang", "text"))
    sampled_keys = _sample_keys(keyed_docs, sample_per_language)
    idf = _inverse_document_frequencies(labelled.select("text"))

    def fit_language(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("key")["text"].to_pylist()
        centroids = _spherical_kmeans(
            [tf_idf(t, idf) for t in texts], centroids_per_language
        )
        thresholds = tolerance * _fit_cosine_thresholds(texts, idf, centroids)
        language = sample["lang"][0].as_py()
        rows = [
            {"lang": language, "centroid": c, "floors": thresholds}
            for c in centroids.T.copy()
        ]
        return pa.Table.from_pylist(rows)

    fitted = (
        join_sized_lookup(
            keyed_docs, sampled_keys, sampled_keys.count(), "key", "left_semi"
        )
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            fit_language, "lang STRING, centroid ARRAY<FLOAT>, floors ARRAY<DOUBLE>"
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids, thresholds = (
        np.array(list(fitted[c].to_numpy())) for c in ("centroid", "floors")
    )
    return LanguageModel(
        idf, fitted["lang"].to_pylist(), centroids.T.copy(), thresholds
    )


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return a unit TF-IDF vector, using sublinear TF so a repeated word cannot dominate."""
    features, counts = np.unique(_ngrams(text), return_counts=True)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return SparseVector(features, weights / np.linalg.norm(weights))


def _ngrams(text: str) -> np.ndarray:
    """Hash each lowercased n-gram to a feature index, treating non-letters as word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return code_points[:0]
    symbols = (code_points * is_letter + 1)[is_letter | np.append(True, is_letter[:-1])]
    hashes = [symbols * _GOLDEN_RATIO]
    for n in range(1, _LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + symbols[n:]) * _GOLDEN_RATIO)
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


def _sample_keys(keyed_docs: DataFrame, sample_size: int) -> DataFrame:
    """Materialize a bottom-k sample of each language's distinct keys, which are uniform hashes."""
    distinct_keys = materialize(keyed_docs.select("lang", "key").distinct())
    counts = materialize(distinct_keys.groupBy("lang").count())
    if (n_languages := counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"There are {n_languages} labels; at most {MAX_LANGUAGES} are allowed."
        )
    # Prefilter to avoid skew: task input scales with the sample size, however common the language.
    expected_rank = (col("key") / 2.0**64 + 0.5) * col("count")
    is_candidate = expected_rank <= 2 * sample_size + 30
    candidates = distinct_keys.join(broadcast(counts), "lang").filter(is_candidate)
    return materialize(
        top_k_per_group(candidates, ["lang"], ["key"], sample_size).select("key")
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-task document frequencies summed in Spark.

    Each task accumulates into one array, whose last element is the document count.
    """

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for (text,) in rows:
            # NumPy increments a repeated index only once, so a feature counts once per document.
            counts[np.append(_ngrams(text), _N_FEATURES)] += 1
        seen = np.flatnonzero(counts)
        return zip(seen.tolist(), counts[seen].tolist())

    sums = (
        map_rows(texts, count_partition, "feature INT, n BIGINT")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_N_FEATURES + 1)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: Sequence[SparseVector], k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids, dropping tiny clusters, which are mostly mislabelled text."""
    k = max(1, min(k, len(vectors) // _TEXTS_PER_CENTROID))
    labels = np.arange(len(vectors)) % k
    previous_score = 0.0
    while True:
        sizes = np.bincount(labels, minlength=k)
        sums = np.zeros((k, _N_FEATURES), np.float32)
        for vector, label in zip(vectors, labels):
            sums[label, vector.features] += vector.weights
        sums = sums[sizes >= min(_TEXTS_PER_CENTROID, sizes.max())]
        centroids = np.ascontiguousarray(
            sums.T / np.linalg.norm(sums, axis=1).clip(1e-9)
        )
        similarities = np.array([vector.cosines(centroids) for vector in vectors])
        labels = similarities.argmax(axis=1)
        score = similarities.max(axis=1).mean()
        if score <= previous_score + 1e-5:
            return centroids
        previous_score = score


def _fit_cosine_thresholds(
    texts: Sequence[str], idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a language's ``_LOW_QUANTILE`` of nearest-centroid similarity per size class."""
    scores_by_size: dict[int, list[float]] = {}
    for text in texts:
        midpoint = len(text) // 2
        for excerpt in [
            text,
            *(text[midpoint : midpoint + n] for n in _EXCERPT_LENGTHS),
        ]:
            vector = tf_idf(excerpt, idf)
            scores_by_size.setdefault(vector.size_class, []).append(
                vector.cosines(centroids).max()
            )
    scores_by_size[0] = [0.0]
    sizes = sorted(scores_by_size)
    quantiles = [np.quantile(scores_by_size[size], _LOW_QUANTILE) for size in sizes]
    return np.interp(np.arange(_FEATURE_BITS + 2), sizes, quantiles)
