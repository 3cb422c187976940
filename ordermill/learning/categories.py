"""Predict a category for each product from its numeric features."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    rint,
    sequence,
    struct,
    zeroifnull,
)

from ordermill.models.staging import stg_products
from ordermill.operators.keys import lookup
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source

FEATURE_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# Log features are quantized to integers at this many steps per unit, so that their sums are exact.
QUANTIZATION_STEPS = 100
# Pseudo-count, in products, used to shrink each category mean towards the overall mean.
PRIOR_WEIGHT = 0.1
# Keeps each feature's variance positive when there are very few products.
PRIOR_SUM_OF_SQUARES = (QUANTIZATION_STEPS / 4) ** 2


def product_category_suggestions(
    spark: SparkSession,
    source: Source,
    product_block_size: int = 20_000,
    category_block_size: int = 1000,
) -> DataFrame:
    """Suggest a category for every product, to fill in missing categories and flag incorrect ones.

    The model is Gaussian naive Bayes on log features, with one pooled variance per feature. Its sufficient
    statistics are sums, which allows leave-one-out scoring: a product's own label never leaks into its
    prediction. Null or non-positive feature values are treated as missing. Each task scores one block of
    products against one block of categories, so the job scales to any number of both.
    """
    label_col = "product_category_name"
    quantized_features = (
        rint(log(feature) * QUANTIZATION_STEPS).alias(feature)
        for feature in FEATURE_COLUMNS
    )
    features_df = (
        stg_products(spark, source)
        .select("product_id", label_col, *quantized_features)
        .distinct()
    )
    products, metrics = materialize_with_metrics(features_df, count=F.count("*"))

    category_aggs = {"size": F.count("*")}
    overall_aggs = {"categories": F.count("*")}
    for feature in FEATURE_COLUMNS:
        count, total, squares = (
            f"{feature}_{stat}" for stat in ("count", "total", "squares")
        )
        value = zeroifnull(feature)
        category_aggs |= {
            count: F.count(feature),
            total: F.sum(value),
            squares: F.sum(value * value),
        }
        rss = col(squares) - col(total) ** 2 / greatest(count, lit(1))
        overall_aggs |= {
            count: F.sum(count),
            total: F.sum(total),
            f"{feature}_unexplained": F.sum(rss),
        }
    stats_df = (
        products.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(*(expr.alias(key) for key, expr in category_aggs.items()))
    )
    categories, overall = materialize_with_metrics(stats_df, **overall_aggs)

    num_blocks = {
        "product_id": 1 + metrics["count"] // product_block_size,
        label_col: 1 + overall["categories"] // category_block_size,
    }

    def group_by_block_pair(df: DataFrame, hash_key: str, other_key: str):
        """Hash each row into a block, replicate it for every block of the other side, and group by block pair."""
        hashed_df = df.withColumn(
            f"{hash_key}_block", pmod(F.hash(hash_key), lit(num_blocks[hash_key]))
        )
        replicated_df = hashed_df.withColumn(
            f"{other_key}_block",
            explode(sequence(lit(0), lit(num_blocks[other_key] - 1))),
        )
        return replicated_df.groupBy(*(f"{key}_block" for key in num_blocks))

    product_groups = group_by_block_pair(
        lookup(products, categories, label_col), "product_id", label_col
    )
    scored_df = product_groups.cogroup(
        group_by_block_pair(
            categories.toDF(*categories.columns), label_col, "product_id"
        )
    ).applyInPandas(
        partial(_predict_category_in_block, pd.Series(overall, dtype=float)),
        f"product_id string, {label_col} string, odds double, category string",
    )
    best_category = min_by("category", struct(-col("odds"), "category"))
    return scored_df.groupBy("product_id", label_col).agg(
        best_category.alias("suggested_category")
    )


def _predict_category_in_block(
    overall: pd.Series, products: pd.DataFrame, categories: pd.DataFrame
) -> pd.DataFrame:
    """Return each product's most likely category in a block. Product rows must include their category's statistics."""

    def get_stat(stats: pd.DataFrame | pd.Series, stat: str) -> np.ndarray:
        return (
            stats[[f"{feature}_{stat}" for feature in FEATURE_COLUMNS]]
            .fillna(0)
            .to_numpy(float)
        )

    def explained_ss(total: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Return the sum of squares explained by the category mean."""
        return total**2 / np.maximum(count, 1)

    labels = products["product_category_name"]
    features = products[list(FEATURE_COLUMNS)]
    is_observed = features.notna().to_numpy()
    values = features.fillna(0).to_numpy(float)

    # Leave-one-out (LOO): subtract each product from its category's statistics and from the overall statistics.
    in_training = is_observed & labels.notna().to_numpy()[:, None]
    contribution = values * in_training
    loo_counts = get_stat(products, "count") - in_training
    loo_totals = get_stat(products, "total") - contribution
    overall_counts = get_stat(overall, "count") - in_training
    overall_mean = (get_stat(overall, "total") - contribution) / np.maximum(
        overall_counts, 1
    )
    rss_delta = (
        contribution**2
        - explained_ss(loo_totals + contribution, loo_counts + in_training)
        + explained_ss(loo_totals, loo_counts)
    )
    variance = (get_stat(overall, "unexplained") - rss_delta + PRIOR_SUM_OF_SQUARES) / (
        overall_counts + 1
    )

    def log_posterior(
        size: np.ndarray, count: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        weight = count + PRIOR_WEIGHT
        mean = (total + PRIOR_WEIGHT * overall_mean) / weight
        variance_scale = 1 + 1 / weight
        deviance = (values - mean) ** 2 / (variance * variance_scale) + np.log(
            variance_scale
        )
        return np.where(
            size > 0,
            np.log(np.maximum(size, 1)) - (deviance * is_observed).sum(1) / 2,
            -np.inf,
        ).round(6)

    categories = categories.sort_values("product_category_name")
    names = pd.Index(categories["product_category_name"])
    sizes = categories["size"].to_numpy(float)
    counts = get_stat(categories, "count")
    totals = get_stat(categories, "total")
    label_idx = names.get_indexer(labels)
    loo_scores = log_posterior(
        products["size"].fillna(0).to_numpy(float) - 1, loo_counts, loo_totals
    )
    best_scores = np.full(len(label_idx), -np.inf)
    predictions = np.full(len(label_idx), None)
    for i, category in enumerate(names):
        scores = np.where(
            label_idx == i, loo_scores, log_posterior(sizes[i], counts[i], totals[i])
        )
        predictions[scores > best_scores] = category
        best_scores = np.maximum(best_scores, scores)
    return products[["product_id", "product_category_name"]].assign(
        odds=best_scores, category=predictions
    )
