"""Entry point for the daily refresh: load the CSV export, build views and marts, run checks and write the summary."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, map_from_arrays

from ordermill.models.layers import LAYERS
from ordermill.models.staging import STAGING_RULES
from ordermill.plans.audits import row_counts
from ordermill.plans.layers import Run, build_layer, load_raw_layer
from ordermill.plans.warehouse import (
    CHECK_RESULTS,
    NAMESPACE_OF,
    RUN_SUMMARY,
    VIEW_SIZES,
    VIEWS,
    Warehouse,
)
from ordermill.quality.declared import (
    ALL_ROWS,
    CHECK_KEY,
    DECLARED_CHECKS,
    NOT_NULL,
    Check,
    all_passed,
    run_checks,
)
from ordermill.reports.dashboards import run_summary
from ordermill.session import run_in_parallel
from ordermill.sources.csv_export import export_fingerprint, locate_exports
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

WITHDRAWN = "withdrawn"


@dataclass(frozen=True, eq=False)
class RefreshResult:
    """The result of a completed refresh. ``passed`` is true if every declared check passed."""

    warehouse: Warehouse
    passed: bool

    def checks(self) -> DataFrame:
        """Return the result of each declared check."""
        return self.warehouse[CHECK_RESULTS]

    def summary(self) -> DataFrame:
        """Return the run summary: one row, or no rows if a check failed."""
        return self.warehouse[RUN_SUMMARY]

    def report(self) -> DataFrame:
        """Return one row per relation with its layer, row count, and number of checks run and failed."""
        table_counts = row_counts(self.warehouse, (*LAYERS["raw"], *LAYERS["marts"]))
        layer_map = map_from_arrays(
            lit(list(NAMESPACE_OF)), lit(list(NAMESPACE_OF.values()))
        )
        relation_counts = table_counts.union(self.warehouse[VIEW_SIZES]).withColumn(
            "layer", layer_map[col("relation")]
        )
        grouped_checks = self.checks().groupBy("relation")
        check_counts = grouped_checks.agg(
            count("*").alias("checks_run"),
            count_if(~col("passed")).alias("checks_failed"),
        )
        return (
            relation_counts.join(check_counts, "relation", "left")
            .select("layer", "relation", "row_count", "checks_run", "checks_failed")
            .fillna(0)
            .withColumn("run_passed", lit(self.passed))
        )


def run_refresh(
    spark: SparkSession,
    export_folder: str,
    location: str,
    file_names: Mapping[str, str] | None = None,
    run: Run = Run(),
) -> RefreshResult:
    """Rebuild the warehouse at ``location`` from the CSV export in ``export_folder``.

    The previous run's summary and check results are cleared first. A failing stage raises, and no later
    stage runs. Failed checks leave the marts in place and the summary empty. Call this again to resume an
    interrupted run: as long as the export is unchanged, the tables it completed are reused.
    """
    warehouse = Warehouse(spark, location)
    run = replace(
        run, label=run.label or _run_label(warehouse, export_folder, file_names)
    )

    clear_check_results(warehouse)
    load_raw_layer(warehouse, export_folder, file_names, run)
    for layer in ("staging", "intermediate", "marts"):
        build_layer(warehouse, layer, run)
    return RefreshResult(
        warehouse, publish_check_results(warehouse, warehouse, run.label)
    )


def clear_check_results(warehouse: Warehouse) -> None:
    """Empty the summary and check results so that readers don't see stale results once the tables change."""
    for name in (RUN_SUMMARY, CHECK_RESULTS):
        table = warehouse.storage(name)
        if (latest := table.latest()) and latest.label != WITHDRAWN:
            warehouse.replace_table(name, table.read().limit(0), WITHDRAWN)


def publish_check_results(
    warehouse: Warehouse, relations: Mapping[str, DataFrame], label: str = ""
) -> bool:
    """Write the results of the declared checks and, if they all pass, the summary. Return whether they passed.

    The same pass counts the rows in each view and reads every timestamp column, so a malformed timestamp raises
    here even if no mart or check uses that column.
    """
    extra_checks = [
        Check(view, column, NOT_NULL)
        for view, rule in STAGING_RULES.items()
        for column in rule.times.values()
    ]
    extra_checks += [Check(view, "*", ALL_ROWS) for view in VIEWS]
    results = materialize(
        run_checks(relations, list(dict.fromkeys((*DECLARED_CHECKS, *extra_checks))))
    )

    declared_keys = [
        f"{check.relation} {check.column} {check.name}" for check in DECLARED_CHECKS
    ]
    declared_results = results.filter(concat_ws(" ", *CHECK_KEY).isin(declared_keys))
    view_counts = results.filter(col("check_name") == ALL_ROWS).select(
        "relation", col("failures").alias("row_count")
    )
    tables = {CHECK_RESULTS: declared_results, VIEW_SIZES: view_counts}
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.replace_table(name, tables[name], label),
        tables,
    )

    passed = all_passed(declared_results)
    warehouse.replace_table(
        RUN_SUMMARY, run_summary(warehouse.spark, relations).filter(lit(passed)), label
    )
    log.info("All checks passed" if passed else "Checks failed, so there is no summary")
    return passed


def _run_label(
    warehouse: Warehouse, export_folder: str, file_names: Mapping[str, str] | None
) -> str:
    """Return a label that is stable across retries on the same export until one of them writes the summary."""
    spark = warehouse.spark
    completed_versions = [
        version.number
        for version in warehouse.storage(RUN_SUMMARY).versions()
        if version.label != WITHDRAWN
    ]
    fingerprint = export_fingerprint(
        spark, locate_exports(spark, export_folder, file_names)
    )
    return f"run{max(completed_versions, default=-1) + 1}-{fingerprint}"
