"""City name normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ordermill.functions.text import folded
from ordermill.models.staging import stg_customers, stg_sellers
from ordermill.operators.keys import lookup, union_all
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source


def city_name_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Map each state and city spelling to its most frequent variant, so reports group each city consistently.

    Returns one row per spelling, with the number of customers and sellers that use it.

    Spellings that differ only in case, accents, Unicode form or whitespace are treated as the same location.
    """

    def select_addresses(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.select(f"{prefix}_id", f"{prefix}_state", f"{prefix}_city")
            .toDF("id", "state", "city")
            .distinct()
        )

    addresses = union_all(
        [
            select_addresses(stg_customers(spark, source), "customer"),
            select_addresses(stg_sellers(spark, source), "seller"),
        ]
    )
    spelling_counts = (
        addresses.dropna().groupBy("state", "city").agg(count("*").alias("row_count"))
    )
    match_keys = {
        "folded_state": folded(col("state")),
        "folded_city": folded(col("city")),
    }
    spellings = materialize(spelling_counts.withColumns(match_keys))
    canonical = spellings.groupBy(*match_keys).agg(
        F.min(struct(-col("row_count"), "state", "city")).alias("best")
    )
    return lookup(spellings, canonical, list(match_keys), "inner").select(
        "state",
        "city",
        "row_count",
        col("best.state").alias("clean_state"),
        col("best.city").alias("clean_city"),
    )
