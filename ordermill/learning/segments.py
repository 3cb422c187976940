"""Customer segmentation by recency, order count and revenue (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    expr,
    lit,
    log,
    stddev_pop,
    when,
)

from ordermill.learning.features import clipped_log1p
from ordermill.reports.customers import customer_lifetime_value
from ordermill.sources.tables import Source

_PROFILE_COLUMNS = (
    "customer_unique_id",
    "recency_days",
    "total_orders",
    "total_revenue",
)

Point = Sequence[float]


def customer_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on standardised recency, log order count and log revenue.

    Returns one row per customer, so marketing can target loyal, new and lapsed buyers separately. Segment 1 has the
    highest average revenue. The log transform keeps a few very large buyers from dominating the clusters.
    """
    features = {
        "recency": F.col("recency_days"),
        "frequency": log("total_orders"),
        "value": clipped_log1p("total_revenue"),
    }
    customers = customer_lifetime_value(spark, source).select(*_PROFILE_COLUMNS)
    stats = customers.agg(
        count("*").alias("persons"),
        *(avg(col).alias(f"{name}_mean") for name, col in features.items()),
        *(
            when(F.min(col) < F.max(col), stddev_pop(col)).alias(f"{name}_spread")
            for name, col in features.items()
        ),
    ).first()
    if not stats["persons"]:
        return customers.withColumn("segment", lit(1))

    def z_score(name: str) -> Column:
        stddev = stats[f"{name}_spread"]
        return (features[name] - stats[f"{name}_mean"]) / stddev if stddev else lit(0.0)

    points = customers.withColumn("point", array(*map(z_score, features)))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02)
    centroids = kmeans.fit(
        points.select(array_to_vector(F.col("point")).alias("features"))
    ).clusterCenters()
    centroids, clusters = _fill_empty_clusters(
        points, [centroid.tolist() for centroid in centroids], num_segments
    )

    by_revenue = sorted(
        clusters, key=lambda cluster: (-cluster.revenue, cluster.centre)
    )
    segment = array_position(
        lit([cluster.centre for cluster in by_revenue]), _nearest_centroid(centroids)
    )
    return points.select(*_PROFILE_COLUMNS, segment.cast("int").alias("segment"))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )

    structs = ", ".join(
        f"struct({distance_sql(centroid)} AS distance, {i} AS centre)"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({structs})).centre")


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], list[Row]]:
    """Return the centroids and one summary row per non-empty cluster.

    With many duplicate points, k-means can produce too few clusters. In that case, repeatedly split the largest
    cluster that has distinct points, using two of them as centroids, until there are enough or none can be split.
    """
    while True:
        clusters = (
            points.groupBy(_nearest_centroid(centroids).alias("centre"))
            .agg(
                count("*").alias("persons"),
                avg("total_revenue").alias("revenue"),
                F.min("point").alias("lowest"),
                F.max("point").alias("highest"),
            )
            .collect()
        )
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(clusters) >= num_segments or not splittable:
            return centroids, clusters
        largest = max(splittable, key=lambda cluster: (cluster.persons, cluster.centre))
        centroids = [
            centroids[row.centre] for row in clusters if row is not largest
        ] + [largest.lowest, largest.highest]
