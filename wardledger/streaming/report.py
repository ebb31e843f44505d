"""Incremental maintenance of the published report from encounter, visit update and charge feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardledger.jobs.stored_visits import StoredVisits
from wardledger.operators.unions import union_by_name, union_with_tag
from wardledger.plans.charges import filter_charges_in_scope
from wardledger.plans.layout import REPORT_COLUMNS, REPORT_SCHEMA
from wardledger.plans.report import Report
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope
from wardledger.sources.batch_tables import AppendTable, GroupedTable
from wardledger.sources.folders import stage
from wardledger.sources.schemas import LONG, TABLES, schema_of
from wardledger.sources.warehouse import Source
from wardledger.streaming.feeds import Feed
from wardledger.streaming.job import StreamJob

ENCOUNTER_KEY = "encounter_key"
STORED_REPORT_SCHEMA = StructType([*REPORT_SCHEMA, *schema_of(encounter_key=LONG)])
VISIT_DETAIL_COLUMNS = [
    name for name in TABLES["visits"].names if name not in ("visit_key", ENCOUNTER_KEY)
]


class LiveReport(StreamJob):
    """Recomputes and replaces the report rows of the encounters affected by each micro-batch.

    Report rows are independent across encounters. The job therefore stores all ingested data by
    encounter key, even if the encounter has not arrived yet, and runs the batch report on the
    affected encounters only. Batch cost scales with their data, not with the size of the report.

    Visits are initialized from the warehouse snapshot. Dimensions are assumed to be static.
    """

    feed_tables = ("encounters", "visit_updates", "billing_transactions")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str | None = None,
        scope: ReportScope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, source, folder)
        self.folder = scope.subfolder(self.folder)
        self.table = GroupedTable(
            spark, f"{self.folder}/report", STORED_REPORT_SCHEMA, ENCOUNTER_KEY
        )
        self._coverage = Coverage(self.warehouse, scope)
        trimmed_warehouse = self.warehouse.with_tables(
            visits=self._trimmed(self.warehouse["visits"])
        )
        self._visits = StoredVisits(trimmed_warehouse, f"{self.folder}/visits")
        self._arrived = {
            name: AppendTable(
                spark, f"{self.folder}/{name}", TABLES[name], ENCOUNTER_KEY
            )
            for name in ("encounters", "billing_transactions")
        }

    def start(self, *feeds: Feed, every: str | None = None) -> StreamingQuery:
        self._visits.load()
        return super().start(*feeds, every=every)

    def transform(
        self, encounters_df: DataFrame, updates_df: DataFrame, ledger_df: DataFrame
    ) -> DataFrame:
        """Union the feeds into one stream, tagged by source table.

        Encounters are not filtered by date, since a visit in the window may reference any of them.
        """
        updates_df = self._trimmed(updates_df)
        charges_df = filter_charges_in_scope(self._coverage, ledger_df)
        return union_with_tag(
            "feed", dict(zip(self.feed_tables, (encounters_df, updates_df, charges_df)))
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        feed_dfs = {
            name: batch_df.filter(col("feed") == name) for name in self.feed_tables
        }
        changed_dfs = [
            table.append(batch_id, feed_dfs[name])
            for name, table in self._arrived.items()
        ]
        updates_df = feed_dfs["visit_updates"].select(TABLES["visit_updates"].names)
        visit_keys_df = self._visits.apply(updates_df, batch_id)
        # A reassigned or deleted visit also affects its previous encounter.
        changed_dfs += [updates_df, self._visits.read(batch_id - 1, visit_keys_df)]
        affected_keys_df = stage(
            union_by_name(df.select(ENCOUNTER_KEY) for df in changed_dfs)
            .dropna()
            .distinct(),
            "touched",
        )

        fact_dfs = {
            name: table.matching(affected_keys_df)
            for name, table in self._arrived.items()
        }
        visits_df = stage(
            self._visits.of_encounters(affected_keys_df), "touched-visits"
        )
        coverage = self._coverage.over(
            self.warehouse.with_tables(visits=visits_df, **fact_dfs)
        )
        self.table.replace(
            batch_id,
            affected_keys_df,
            Report.of(coverage).rows().select(STORED_REPORT_SCHEMA.names),
        )

    def _trimmed(self, visits_df: DataFrame) -> DataFrame:
        """Null out the detail columns of visits outside the reporting window.

        These visits only mark their encounter as booked, which requires just their keys.
        """
        in_window = self._coverage.window.contains("date_key")
        return visits_df.withColumns(
            {name: when(in_window, col(name)) for name in VISIT_DETAIL_COLUMNS}
        )


def maintain_streaming_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Stream encounters, visit updates and the ledger into an incrementally maintained report."""
    return (
        LiveReport(spark, source, output, scope).replay_history().select(REPORT_COLUMNS)
    )
