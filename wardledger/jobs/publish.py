"""Publish the report as a Parquet table, a CSV export or a row-limited preview."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from wardledger.operators.limits import limit_rows_per_tag
from wardledger.plans.layout import CHARGES, REPORT_COLUMNS, REPORT_SCHEMA
from wardledger.plans.report import Report, report_rows
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.sinks import read_text, store_partitioned, write_text
from wardledger.sources.warehouse import Source, open_warehouse

PREVIEW_ROWS = 10_000


def encounter_charge_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: date = DEFAULT_SCOPE.start,
    end: date = DEFAULT_SCOPE.end,
    service_area: str = DEFAULT_SCOPE.service_area,
) -> DataFrame:
    """Write and return the report for a date range and service area, partitioned by record type.

    A rerun overwrites everything in ``output``. A missing column or an ambiguous date fails the
    job before the existing output is modified.
    """
    warehouse = open_warehouse(spark, source)
    report_df = report_rows(spark, warehouse, ReportScope(start, end, service_area))
    return store_partitioned(
        report_df, warehouse.output_folder(output, "report"), "record_type"
    )


def report_text_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export the report as CSV files for external tools, and return the exported rows."""
    warehouse = open_warehouse(spark, source)
    report_df = report_rows(spark, warehouse, scope)
    output = warehouse.output_folder(output, "report-text")
    write_text(report_df, output)
    return read_text(spark, output, REPORT_SCHEMA)


def report_capped_preview(
    spark: SparkSession,
    source: Source,
    scope: ReportScope = DEFAULT_SCOPE,
    rows_per_set: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a deterministic preview with a row limit on each of the report's four row sets.

    The limit is applied last, so amounts, lists and categories are computed from the full input.
    """
    row_set = concat(
        when(col("is_visit"), "visit_").otherwise("non_visit_"),
        when(col("record_type") == CHARGES, "charge_rows").otherwise(
            "appointment_rows"
        ),
    )
    report_df = Report.of(open_coverage(spark, source, scope)).rows()
    tagged_df = report_df.select(row_set.alias("row_set"), *REPORT_COLUMNS)
    return limit_rows_per_tag(tagged_df, "row_set", rows_per_set)
