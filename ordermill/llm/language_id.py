"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language, and the centroid with the highest cosine similarity determines the prediction. Short texts are
less similar to every centroid than long ones, so the rejection threshold depends on text size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, isnotnull, size, xxhash64

from ordermill.llm import arrays
from ordermill.llm.frames import materialize_and_clean_shuffle
from ordermill.llm.workers import returns_memory
from ordermill.operators.keys import lookup
from ordermill.operators.windows import top_per_group

UNDETERMINED = "und"
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
CHARS_PER_BATCH = 2**20
KMEANS_ITERATIONS = 12
SIZE_BINS = 12
PREDICTION_FIELDS = {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights and a ``centroids`` matrix with one column per entry in ``languages``.

    ``typical`` holds a calibration curve per language, mapping log feature count to the median log cosine
    similarity of that language's training texts.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: dict[str, tuple[list[float], list[float]]]

    def predict(self, text: Column | str, min_score_ratio: float = 0.4) -> Column:
        """Return a struct of the nearest centroid's ``lang``, the cosine similarity ``score`` and a ``rejected`` flag.

        Texts are scored without truncation and rejected if the score is below ``min_score_ratio`` times the typical
        score for that language and size. Ties go to the language that sorts first. Null texts and texts without
        letters are labelled ``und``, scored 0 and rejected. An empty model labels all other texts ``und`` too, but
        does not reject them because it has no threshold to apply.
        """

        @returns_memory
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letters = _build_letter_table()
            for texts in batches:
                predictions = [
                    self._verdict(
                        *_extract_features(value.as_py(), letters), min_score_ratio
                    )
                    for value in texts
                ]
                yield pa.array(predictions, pa.struct(PREDICTION_FIELDS))

        return arrow_udf(classify, "lang string, score double, rejected boolean")(text)

    def _verdict(
        self, features: np.ndarray, counts: np.ndarray, min_score_ratio: float
    ) -> tuple[str, float, bool]:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        similarities = _normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(1.0, float(similarities.max()))
        log_sizes, log_scores = self.typical[language]
        log_size = np.log(len(features))
        # Below the sizes seen in training, cosine similarity scales with the square root of the feature count.
        typical_score = np.exp(
            np.interp(log_size, log_sizes, log_scores)
            + min(0.0, log_size - log_sizes[0]) / 2
        )
        return language, score, bool(score < min_score_ratio * typical_score)


def fit_language_model(
    train_df: DataFrame, centroids: int = 4, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per ``lang`` on a sample of at most ``texts_per_language`` ``text`` values.

    Sampling takes the distinct texts with the smallest hashes, so duplicates and row order don't affect the result.
    Rows with a null language or no letters are ignored. The model uses 128 kB per centroid.
    """
    valid_df = train_df.filter(isnotnull("lang") & isnotnull("text"))
    hashed_df = valid_df.select("lang", "text", xxhash64("text").alias("draw"))
    cutoffs = materialize_and_clean_shuffle(
        sample_cutoffs(hashed_df, texts_per_language)
    )
    texts = (
        lookup(hashed_df, cutoffs, "lang", "inner")
        .filter(col("draw") <= col("cutoff"))
        .distinct()
    )

    feature_counts = arrow_udf(
        _count_features, "features array<int>, counts array<int>"
    )("text")
    sample = materialize_and_clean_shuffle(
        texts.select("lang", "draw", feature_counts.alias("vector")).select(
            "lang", "draw", "vector.*"
        )
    )
    sample = sample.filter(size("features") > 0)
    idf = _inverse_document_frequencies(sample)

    def fit_centroids(group: pa.Table) -> pa.Table:
        return _cluster_language(group.sort_by("draw"), idf, centroids)

    schema = "lang string, number int, centroid binary, sizes array<double>, levels array<double>"
    rows = sorted(sample.groupBy("lang").applyInArrow(fit_centroids, schema).collect())
    matrix = (
        np.array([np.frombuffer(row.centroid, np.float32) for row in rows])
        .reshape(-1, FEATURES)
        .T.copy()
    )
    return LanguageModel(
        idf,
        matrix,
        [row.lang for row in rows],
        {row.lang: (row.sizes, row.levels) for row in rows},
    )


def sample_cutoffs(hashed_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``cutoff`` per ``lang`` that selects the ``sample_size`` smallest distinct 64-bit hashes in ``draw``.

    Hashes are uniform, so rank can be estimated from the value. Only likely candidates are sorted, and their number
    does not grow with a language's row count. The probability of too few candidates to fill the sample is below 1e-10.
    """
    hashes = materialize_and_clean_shuffle(hashed_df.select("lang", "draw").distinct())
    with_counts = lookup(
        hashes,
        materialize_and_clean_shuffle(hashes.groupBy("lang").count()),
        "lang",
        "inner",
    )
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = with_counts.filter(expected_rank <= (sample_size**0.5 + 5) ** 2)
    smallest_hashes = top_per_group(candidates, ["lang"], ["draw"], sample_size, "rank")
    return smallest_hashes.groupBy("lang").agg(F.max("draw").alias("cutoff"))


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _extract_features(
    text: str | None, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of the lowercased text and their counts. Non-letters are word boundaries."""
    chars = letters.take(
        np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    )
    chars = chars[np.append(True, (chars[1:] | chars[:-1]) > 0)]
    counts = np.zeros(FEATURES, np.int64)
    multiplier = np.uint32(arrays.HASH_MULTIPLIER >> 32)
    for start in range(0, len(chars) - 1, CHARS_PER_BATCH):
        chunk = chars[start : start + CHARS_PER_BATCH + MAX_NGRAM_LENGTH - 1]
        ngrams = [chunk * multiplier]
        for width in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(
                (ngrams[-1][:-1] + chunk[width:] + np.uint32(width << 24)) * multiplier
            )
        hashes = np.concatenate(
            [ngram_hashes[:CHARS_PER_BATCH] for ngram_hashes in ngrams]
        )
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=FEATURES)
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


@returns_memory
def _count_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    featurize = partial(_extract_features, letters=_build_letter_table())
    vector_type = pa.struct(
        {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
    )
    for texts in batches:
        yield pa.array(
            [
                tuple(part.astype(np.int32) for part in featurize(text.as_py()))
                for text in texts
            ],
            vector_type,
        )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(sample: DataFrame) -> np.ndarray:
    frequencies = np.zeros(FEATURES)
    for feature, count in (
        sample.select(explode("features")).groupBy("col").count().collect()
    ):
        frequencies[feature] = count
    return (1 + np.log((1 + sample.count()) / (1 + frequencies))).astype(np.float32)


def _cluster_language(group: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized round-robin, and fit its calibration curve."""
    features = [row.values.to_numpy() for row in group["features"]]
    weights = [
        _normalized_tfidf(indices, counts.values.to_numpy(), idf)
        for indices, counts in zip(features, group["counts"])
    ]
    assignments = np.arange(len(features)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, FEATURES), np.float32)
        for cluster, indices, weight in zip(assignments, features, weights):
            sums[cluster, indices] += weight
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [
                centroids.take(indices, axis=1) @ weight
                for indices, weight in zip(features, weights)
            ]
        )
        if np.array_equal(assignments, nearest := similarities.argmax(axis=1)):
            break
        assignments = nearest

    points = np.log([[len(indices) for indices in features], similarities.max(axis=1)])
    bins = np.array_split(
        points[:, points[0].argsort(kind="stable")],
        min(SIZE_BINS, len(features)),
        axis=1,
    )
    log_sizes, log_scores = np.transpose(
        [np.median(bin_points, axis=1) for bin_points in bins]
    ).tolist()
    num_centroids = len(centroids)
    return pa.table(
        {
            "lang": [group["lang"][0].as_py()] * num_centroids,
            "number": np.arange(num_centroids, dtype=np.int32),
            "centroid": [centroid.tobytes() for centroid in centroids],
            "sizes": [log_sizes] * num_centroids,
            "levels": [log_scores] * num_centroids,
        }
    )
