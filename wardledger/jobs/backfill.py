"""Backfill the report for every service area and calendar month, multiple partitions per pass."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from wardledger.functions.flags import first_match
from wardledger.functions.measures import money_sum_or_zero, or_zero
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import STORED_BYTES_PER_TASK, is_large
from wardledger.plans.layout import REPORT_COLUMNS, REPORT_SCHEMA
from wardledger.plans.report import Report
from wardledger.plans.scope import Coverage
from wardledger.session import session_settings
from wardledger.sources.batch_tables import KeyedTable
from wardledger.sources.calendar import DateKeyRange, get_month_key_ranges
from wardledger.sources.folders import (
    exists,
    empty_dataframe,
    list_partition_folders,
    overwrite_writer,
)
from wardledger.sources.schemas import DATE, TEXT, schema_of
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

MONTHS_PER_PASS = 24
# Write tasks sort their rows by partition key, so cap the staged input per task to avoid spills.
WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(STORED_BYTES_PER_TASK)}

SLICE_SCHEMA = schema_of(service_area_id=TEXT, report_month=DATE)
SLICE_KEYS = SLICE_SCHEMA.names
STORED_SCHEMA = StructType([*REPORT_SCHEMA, *SLICE_SCHEMA])


class ReportSlice(NamedTuple):
    """A report partition, identified by service area and the first day of the month."""

    service_area_id: str
    report_month: date


class MonthlyCoverage(Coverage):
    """Covers all combinations of the given service areas and months, so facts are read once."""

    area_tags = ("report_area",)
    period_tags = ("report_month",)

    def __init__(
        self, warehouse: Warehouse, areas: list[str], months: dict[date, DateKeyRange]
    ):
        super().__init__(warehouse)
        self._areas = areas
        self._months = months

    def within_window(self, df: DataFrame, date_key: str) -> DataFrame:
        windows = self._months.values()
        full_range = DateKeyRange(
            min(w.first for w in windows), max(w.last for w in windows)
        )
        cases = [
            (window.contains(date_key), month) for month, window in self._months.items()
        ]
        sorted_windows = sorted(windows, key=lambda window: window.first)
        if all(
            earlier.last < later.first for earlier, later in pairwise(sorted_windows)
        ):
            month = first_match(cases)
        else:
            # If date keys are not in chronological order, a key can fall in several months' ranges.
            month = explode(array_compact(array([when(*case) for case in cases])))
        return df.filter(full_range.contains(date_key)).withColumn(
            "report_month", month
        )

    def within_area(self, departments: DataFrame) -> DataFrame:
        tagged = departments.withColumn(
            "report_area", self.rules.comparable("service_area_id")
        )
        return tagged.filter(col("report_area").isin(self._areas))

    def for_every_area(self, departments: DataFrame) -> DataFrame:
        return departments.withColumn("report_area", explode(lit(self._areas)))


class Backfill:
    """Manages a folder of monthly reports and a checkpoint table of completed partitions."""

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str | None,
        months_per_pass: int = MONTHS_PER_PASS,
    ):
        folder = warehouse.output_folder(folder, "backfill")
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._reports = f"{folder}/reports"
        self._finished = KeyedTable(
            self._spark, f"{folder}/finished", SLICE_SCHEMA, SLICE_KEYS
        )
        self._months_per_pass = months_per_pass

    def missing_slices(self) -> list[ReportSlice]:
        """Return the warehouse's (service area, month) partitions not yet marked complete."""
        rules = self._warehouse.rules
        areas = (
            self._warehouse["departments"]
            .filter((col("department_key") > 0) & isnotnull("service_area_id"))
            .filter(rules.is_any("id_type", rules.department_id_type))
            .select(rules.comparable("service_area_id"))
            .distinct()
        )
        expected = {
            ReportSlice(area, month)
            for (area,) in areas.collect()
            for month in self._months
        }
        completed = {ReportSlice(*row) for row in self._finished.read().collect()}
        return sorted(expected - completed)

    def write(self, slices: Iterable[ReportSlice]) -> None:
        """Write or overwrite only these partitions. An interruption loses only the current pass."""
        slices = set(slices)
        months = sorted({month for _, month in slices})
        if unknown_months := set(months) - set(self._months):
            raise ValueError(
                f"no month of the calendar begins on {min(unknown_months)}"
            )
        for offset in range(0, len(months), self._months_per_pass):
            pass_months = months[offset : offset + self._months_per_pass]
            self._write_pass(sorted(s for s in slices if s.report_month in pass_months))

    def read(self) -> DataFrame:
        """Read the stored report rows with their ``service_area_id`` and ``report_month``."""
        if not exists(self._spark, self._reports):
            return empty_dataframe(self._spark, STORED_SCHEMA)
        stored_df = self._spark.read.schema(STORED_SCHEMA).parquet(self._reports)
        # Empty partition values are read back as null. Service areas are never null, so restore "".
        return stored_df.fillna({"service_area_id": ""})

    @cached_property
    def _months(self) -> dict[date, DateKeyRange]:
        return get_month_key_ranges(self._warehouse["dates"])

    def _write_pass(self, slices: list[ReportSlice]) -> None:
        areas = sorted({area for area, _ in slices})
        months = {month: self._months[month] for _, month in slices}
        arrow_table = pa.Table.from_pylist([s._asdict() for s in slices])
        slices_df = self._spark.createDataFrame(arrow_table, SLICE_SCHEMA).coalesce(1)
        existing_files = {
            folder: self._files(folder) for folder in self._stored_folders(slices)
        }
        if existing_files:
            # The overwrite is not atomic, so mark these partitions incomplete until the pass ends.
            self._finished.merge(
                self._finished.next_batch(), slices_df, delete=lit(True)
            )
        report = Report.of(MonthlyCoverage(self._warehouse, areas, months))
        report_df = (
            report.rows()
            .select(
                col("report_area").alias("service_area_id"),
                "report_month",
                *REPORT_COLUMNS,
            )
            .join(broadcast_if_small(slices_df), SLICE_KEYS, "left_semi")
        )
        # Rows are widest in the final output, so large reports skip the rebalance shuffle, at the
        # cost of one file per task per output partition.
        if not is_large(report.counted):
            report_df = report_df.hint("rebalance", *SLICE_KEYS)
        with session_settings(self._spark, WRITE_SETTINGS):
            writer = report_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*SLICE_KEYS).parquet(self._reports)
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for folder, old_files in existing_files.items():
            if self._files(folder) == old_files:
                overwrite_writer(empty_dataframe(self._spark, REPORT_SCHEMA)).parquet(
                    folder
                )
        self._finished.merge(self._finished.next_batch(), slices_df)

    def _stored_folders(self, slices: list[ReportSlice]) -> list[str]:
        return [
            folder
            for area, area_folder in list_partition_folders(
                self._spark, self._reports
            ).items()
            for month, folder in list_partition_folders(
                self._spark, area_folder
            ).items()
            if ReportSlice(area, date.fromisoformat(month)) in slices
        ]

    def _files(self, folder: str) -> set[str]:
        return set(self._spark.read.schema(REPORT_SCHEMA).parquet(folder).inputFiles())


def report_monthly_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Backfill the partitions missing from ``output`` and return totals for all stored reports."""
    backfill = Backfill(open_warehouse(spark, source), output, months_per_pass)
    backfill.write(backfill.missing_slices())
    return (
        backfill.read()
        .groupBy(*SLICE_KEYS, "record_type")
        .agg(
            count("*").alias("report_rows"),
            or_zero(F.sum("encounter_count")).alias("encounter_count"),
            or_zero(F.sum("open_encounters")).alias("open_encounters"),
            money_sum_or_zero("total_amount").alias("total_amount"),
        )
    )
