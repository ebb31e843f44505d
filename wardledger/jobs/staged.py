"""Run the report as a restartable batch job that materialises every stage as a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardledger.operators.unions import union_with_tag
from wardledger.plans import charges, dimensions, encounters
from wardledger.plans.layout import REPORT_COLUMNS
from wardledger.plans.report import Report
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.sources.folders import is_write_complete, store
from wardledger.sources.sinks import store_clustered
from wardledger.sources.warehouse import Source

LOOKUP_KEYS = {
    "service_departments": "department_key",
    "places_of_service": "place_key",
    "current_providers": "durable_key",
}


class StagedRun:
    """A restartable run of the batch job over a single warehouse load.

    Completed stages are reused, and incomplete ones are overwritten without being read. Use a new
    folder for each new load.
    """

    def __init__(self, coverage: Coverage, folder: str):
        self.folder = coverage.scope.subfolder(folder)
        self.tables: dict[str, DataFrame] = {}
        self._coverage = coverage

    def run(self, stop_after: str | None = None) -> dict[str, DataFrame]:
        """Write missing stages through ``stop_after`` (default: all) and return tables by name."""
        stages = self._stages()
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"there is no stage {stop_after}; the stages are {', '.join(stages)}"
            )
        for name, build_fn in stages.items():
            self.tables[name] = self._stored(name, build_fn)
            if name == stop_after:
                break
        return self.tables

    def _stages(self) -> dict[str, Callable[[], DataFrame]]:
        coverage, tables = self._coverage, self.tables
        warehouse = coverage.warehouse
        spark = coverage.warehouse.spark
        return {
            "appointment_statuses": lambda: dimensions.appointment_statuses(
                spark, warehouse
            ),
            "service_departments": lambda: dimensions.get_labelled_departments(
                coverage
            ),
            "places_of_service": lambda: dimensions.places_of_service(spark, warehouse),
            "current_providers": lambda: dimensions.current_providers(spark, warehouse),
            "charge_detail": lambda: charges.charge_detail(
                spark, warehouse, coverage.scope
            ),
            "ranked_accounts": lambda: charges.rank_accounts(tables["charge_detail"]),
            "charge_summary": lambda: charges.summarise_charges(
                tables["charge_detail"], coverage.rules
            ),
            "eligible_visits": lambda: encounters.get_visits_in_scope(coverage),
            "non_visit_encounters": lambda: encounters.get_non_visits_in_scope(
                coverage
            ),
            "encounter_charge_report": self._report,
        }

    def _report(self) -> DataFrame:
        report = Report(
            self._coverage,
            statuses=self.tables["appointment_statuses"],
            departments=self.tables["service_departments"],
            providers=self.tables["current_providers"],
            counted=self.tables["charge_summary"],
            summary=self.tables["charge_summary"],
            visits=self.tables["eligible_visits"],
            non_visits=self.tables["non_visit_encounters"],
        )
        return report.rows().select(REPORT_COLUMNS)

    def _stored(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        spark = self._coverage.warehouse.spark
        folder = f"{self.folder}/{name}"
        if is_write_complete(spark, folder):
            return spark.read.parquet(folder)
        if name in LOOKUP_KEYS:
            return store_clustered(build_fn(), folder, [LOOKUP_KEYS[name]])
        return store(build_fn(), folder)


def report_staged_restart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
    pause_after: str | None = "charge_detail",
) -> DataFrame:
    """Run the staged job with a simulated restart, and return the row count of each stage.

    The first run stops after ``pause_after``, which defaults to the only stage that reads the
    ledger. A second run resumes from the same folder, as it would after a failure.
    """
    coverage = open_coverage(spark, source, scope)
    output = coverage.warehouse.output_folder(output, "report-stages")
    if pause_after is not None:
        StagedRun(coverage, output).run(stop_after=pause_after)
    tables = StagedRun(coverage, output).run()
    row_counts = {
        name: table.agg(count("*").alias("stored_rows"))
        for name, table in tables.items()
    }
    return union_with_tag("stage", row_counts)
