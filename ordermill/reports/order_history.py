"""Order status history (SCD Type 2), covering the earlier statuses that a full refresh overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from ordermill.models import facts
from ordermill.models.staging import stage_order_versions
from ordermill.operators.keys import union_all
from ordermill.operators.windows import SplitWindow
from ordermill.sources.tables import Source, read_table


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse consecutive versions of an order with the same status into one row with a validity interval.

    The exported snapshot row is the first version and has no timestamp. Orders without updates skip the
    sort, and orders with very many versions are split across tasks to mitigate skew.
    """
    snapshot = facts.orders(spark, source).select("order_id", "order_status")
    updates = stage_order_versions(read_table(spark, source, "raw_order_updates"))
    updates = updates.select("order_id", "order_status", "exported_at", "update_id")
    updated_ids = updates.select("order_id").distinct()

    one, status = lit(1), col("order_status")
    window = SplitWindow(["order_id"], ["exported_at", "update_id"])
    versions = window.scan(
        window.split(
            union_all(
                [
                    updates.distinct(),
                    snapshot.join(updated_ids, "order_id", "left_semi"),
                ]
            )
        ),
        running={"position": one},
        total={"versions": one},
        previous={"status_before": status},
    )
    transitions = versions.filter(
        (col("position") == 1) | ~status.eqNullSafe(col("status_before"))
    )
    intervals = window.scan(
        transitions,
        running={"spell": one},
        following={"next": struct("position", "exported_at")},
    )
    updated_history = intervals.select(
        "order_id",
        col("spell").cast("int").alias("spell_no"),
        status,
        col("exported_at").alias("valid_from"),
        col("next.exported_at").alias("valid_to"),
        isnull("next").alias("is_current"),
        (coalesce("next.position", col("versions") + 1) - col("position")).alias(
            "version_count"
        ),
    )
    default_cols = {"spell_no": one, "is_current": lit(True), "version_count": one}
    return union_all(
        [
            updated_history,
            snapshot.join(updated_ids, "order_id", "left_anti").withColumns(
                default_cols
            ),
        ]
    )
