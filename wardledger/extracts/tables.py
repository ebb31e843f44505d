"""Extracts that read, stage, cluster and publish whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardledger.functions.measures import money_sum, money_sum_or_zero
from wardledger.jobs.publish import encounter_charge_report
from wardledger.operators.unions import union_with_tag
from wardledger.plans.charges import charge_detail
from wardledger.plans.dimensions import current_providers
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.folders import stage
from wardledger.sources.sinks import store_clustered
from wardledger.sources.warehouse import Source, open_warehouse

FACT_DATE_KEYS = {
    "encounters": "date_key",
    "visits": "date_key",
    "billing_transactions": "service_date_key",
}


def declared_table(
    spark: SparkSession, source: Source, table: str = "billing_transactions"
) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return open_warehouse(spark, source)[table]


def window_row_counts(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each fact table's rows in the reporting window, as a load completeness check."""
    coverage = open_coverage(spark, source, scope)
    counts = {
        table: coverage.within_window(coverage.warehouse[table], date_key).agg(
            count("*").alias("window_rows"),
            F.min(date_key).alias("first_date_key"),
            F.max(date_key).alias("last_date_key"),
        )
        for table, date_key in FACT_DATE_KEYS.items()
    }
    return union_with_tag("table_name", counts)


def staged_charge_totals(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Stage the in-scope charge detail once and total it by date, by department and by provider."""
    detail = stage(charge_detail(spark, source, scope), "charge-detail")
    totals = {
        column: detail.groupBy(col(column).alias("key")).agg(
            money_sum().alias("amount")
        )
        for column in (
            "service_date_key",
            "service_department_key",
            "billing_provider_durable_key",
        )
    }
    return union_with_tag("grouped_by", totals)


def provider_lookup_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the current providers clustered by durable key, for downstream key lookups."""
    warehouse = open_warehouse(spark, source)
    output = warehouse.output_folder(output, "providers")
    return store_clustered(current_providers(spark, warehouse), output, ["durable_key"])


def published_control_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the report and return control totals of the written files for reconciliation."""
    report = encounter_charge_report(
        spark, source, output, scope.start, scope.end, scope.service_area
    )
    return report.groupBy("record_type").agg(
        count("*").alias("report_rows"),
        F.sum("appointment_count").alias("appointment_count"),
        money_sum_or_zero("total_amount").alias("total_amount"),
    )
