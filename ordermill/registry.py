"""Registry of the queries and jobs that the CLI looks up by name."""

from collections.abc import Callable
from typing import NamedTuple

from ordermill.learning import (
    categories,
    effects,
    forecast,
    outcomes,
    recommendations,
    segments,
    topics,
)
from ordermill.models import intermediate, marts
from ordermill.models.layers import MODELS
from ordermill.plans import payment_files
from ordermill.quality import declared, diagnostics, reconciliation, suites
from ordermill.reports import (
    baskets,
    customers,
    dashboards,
    delivery,
    order_history,
    places,
    revenue,
    sellers,
    sketches,
)
from ordermill.sources import received_files
from ordermill.sources.tables import Query
from ordermill.streaming.live_table import LiveTable
from ordermill.streaming.orders import daily_orders, late_order_reviews, order_status
from ordermill.streaming.revenue import category_revenue, payment_analysis


class StreamJob(NamedTuple):
    """A live table's factory function and its required inputs."""

    define: Callable[..., LiveTable]
    streamed_tables: tuple[str, ...]
    reads_static_tables: bool = False


QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        *MODELS.values(),
        intermediate.payments_per_order,
        marts.revenue_per_order,
        marts.seller_order_rollup,
        received_files.check_export_files,
        received_files.scan_review_files,
        received_files.infer_export_types,
        declared.dq_report,
        declared.dq_failing_values,
        suites.dq_ingestion_suite,
        suites.dq_mart_suite,
        diagnostics.dq_orphan_keys,
        diagnostics.dq_repeated_review_ids,
        diagnostics.dq_repeated_positions,
        diagnostics.dq_price_outliers,
        diagnostics.dq_status_conflicts,
        diagnostics.dq_order_timeline,
        diagnostics.profile_raw_columns,
        reconciliation.revenue_reconciliation,
        reconciliation.payment_reconciliation,
        dashboards.run_summary,
        dashboards.dash_kpis,
        dashboards.dash_monthly_revenue_trend,
        dashboards.dash_on_time_trend,
        dashboards.dash_delivery_days_trend,
        dashboards.dash_order_volume,
        dashboards.dash_delivery_status,
        dashboards.dash_category_revenue,
        dashboards.dash_payment_mix,
        dashboards.dash_top_sellers,
        revenue.weekly_operations_review,
        revenue.revenue_growth,
        revenue.revenue_cube,
        revenue.category_scorecard,
        revenue.top_products_per_category,
        delivery.days_late_distribution,
        delivery.delivery_by_route,
        delivery.fulfilment_stage_durations,
        delivery.open_order_backlog,
        delivery.review_score_by_delivery,
        order_history.order_status_history,
        sellers.seller_shipping_compliance,
        sellers.seller_trailing_on_time,
        sellers.seller_revenue_concentration,
        customers.customer_lifetime_value,
        customers.customer_cohort_retention,
        customers.linked_customer_groups,
        baskets.products_bought_together,
        baskets.product_basket_rank,
        places.city_name_cleanup,
        sketches.approx_unique_customers,
        sketches.approx_delivery_percentiles,
        sketches.approx_best_selling_products,
        effects.seller_delivery_effects,
        outcomes.late_delivery_risk,
        outcomes.delivery_days_estimate,
        outcomes.low_review_risk,
        forecast.order_volume_forecast,
        segments.customer_segments,
        categories.product_category_suggestions,
        recommendations.product_recommendations,
        topics.review_complaint_topics,
    )
}

CHECK_SUITES: dict[str, Query] = {
    "declared": declared.dq_report,
    "raw": suites.dq_ingestion_suite,
    "marts": suites.dq_mart_suite,
}

INCREMENTAL_JOBS = {
    "payment_files": payment_files.load_payment_files,
}

STREAMS = {
    "daily_orders": StreamJob(daily_orders, ("raw_orders",)),
    "order_status": StreamJob(order_status, ("raw_order_updates",)),
    "late_order_reviews": StreamJob(
        late_order_reviews, ("raw_orders", "raw_order_reviews")
    ),
    "category_revenue": StreamJob(
        category_revenue, ("raw_order_items",), reads_static_tables=True
    ),
    "payment_analysis": StreamJob(payment_analysis, ("raw_order_payments",)),
}
