"""Compare a previously delivered report with a rerun on current data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from wardledger.functions.measures import or_zero, sum_where
from wardledger.functions.ordering import descending_nulls_last
from wardledger.operators.aggregates import top_row_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.unions import union_with_tag
from wardledger.plans.report import Report
from wardledger.plans.scope import DEFAULT_AS_OF, DEFAULT_SCOPE, Coverage, ReportScope
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

MEASURES = ("encounter_count", "open_encounters", "total_amount")


def report_restatement(
    spark: SparkSession,
    source: Source,
    scope: ReportScope = DEFAULT_SCOPE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find departments whose reported encounters, open encounters or total amount have changed.

    The ``_then`` columns use the base visits table and ledger rows posted through ``as_of``.
    The ``_now`` columns use the visits with all updates applied and the full ledger.
    """
    warehouse = open_warehouse(spark, source)
    posted_transactions = warehouse["billing_transactions"].filter(
        to_date("posted_at") <= as_of
    )
    snapshots = {
        "then": warehouse.with_tables(billing_transactions=posted_transactions),
        "now": warehouse.with_tables(visits=_apply_visit_updates(warehouse)),
    }
    reports = {
        state: Report.of(Coverage(snapshot, scope), itemised=False).rows()
        for state, snapshot in snapshots.items()
    }
    total_exprs = [
        or_zero(sum_where(measure, col("state") == state)).alias(f"{measure}_{state}")
        for measure in MEASURES
        for state in snapshots
    ]
    return (
        union_with_tag("state", reports)
        .groupBy("location", "department")
        .agg(*total_exprs)
        .filter(" OR ".join(f"{measure}_then != {measure}_now" for measure in MEASURES))
    )


def _apply_visit_updates(warehouse: Warehouse) -> DataFrame:
    """Apply each visit's latest upsert or delete. Other rows are kept, including duplicates."""
    visits = warehouse["visits"]
    updates = warehouse["visit_updates"]
    unchanged_visits = lookup(
        visits, updates.select("visit_key"), "visit_key", "left_anti"
    )
    latest_updates = top_row_per_group(
        updates, "visit_key", descending_nulls_last("update_key")
    )
    upserts = latest_updates.filter(~warehouse.rules.is_deletion())
    return unchanged_visits.unionByName(upserts.select(visits.columns))
