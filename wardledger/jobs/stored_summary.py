"""A materialised charge summary that is updated incrementally in batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, month, to_date, xxhash64, year

from wardledger.functions.flags import first_match
from wardledger.operators.joins import with_key_exists_flag, lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.operators.unions import union_by_name
from wardledger.plans.charges import (
    GROUP_KEYS,
    select_charge_detail,
    net_charges,
    summarise_charges,
)
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.sources.batch_tables import INITIAL_STATE_BATCH, AppendTable, KeyedTable
from wardledger.sources.folders import list_partition_folders, create_scratch_folder
from wardledger.sources.key_ranges import prune_by_key_ranges
from wardledger.sources.sinks import store_partitioned
from wardledger.sources.warehouse import Source

ENCOUNTER_KEY = "encounter_key"
FIRST_BATCH = INITIAL_STATE_BATCH
UNDATED_BATCH = 999_999_999
SUMMARY_EXCLUDED_COLUMNS = ("transaction_key", "posted_at", "corrects_key")


class StoredChargeSummary:
    """The charge summary table and the netted detail it is derived from.

    A late charge can change a group's primary account and reorder its code lists, so summary rows
    are not additive. Each batch appends its detail and recomputes only the affected groups.

    Detail for encounters not yet in the warehouse is retained. Every batch rechecks these pending
    encounters and adds the groups of those that have arrived.
    """

    def __init__(self, coverage: Coverage, folder: str):
        spark = coverage.warehouse.spark
        detail = net_charges(select_charge_detail(coverage))
        summary = summarise_charges(detail, coverage.rules)
        self.table = KeyedTable(spark, f"{folder}/summary", summary.schema, GROUP_KEYS)
        self._detail = AppendTable(
            spark, f"{folder}/detail", detail.schema, ENCOUNTER_KEY
        )
        pending_schema = detail.select(ENCOUNTER_KEY).schema
        self._awaited = KeyedTable(
            spark, f"{folder}/awaited", pending_schema, [ENCOUNTER_KEY]
        )
        self._coverage = coverage

    def apply(self, batch_id: int, transactions: DataFrame) -> None:
        """Merge ledger rows into the summary. Reapplying a batch is a no-op."""
        if self.table.has_batch(batch_id):
            return
        netted = net_charges(select_charge_detail(self._coverage, transactions))
        new_detail = self._detail.append(batch_id, netted)
        previous_pending_keys = self._awaited.read(through=batch_id - 1)
        self._note_arrivals(batch_id, new_detail, previous_pending_keys)
        pending_keys = self._awaited.read()
        detail = lookup(new_detail, pending_keys, ENCOUNTER_KEY, "left_anti")
        if self.table.next_batch() > 0:
            arrived_keys = previous_pending_keys.join(
                pending_keys, ENCOUNTER_KEY, "left_anti"
            )
            detail = self._whole_groups(detail, arrived_keys)
        self.table.merge(batch_id, summarise_charges(detail, self._coverage.rules))

    def _note_arrivals(
        self, batch_id: int, new_detail: DataFrame, pending_keys: DataFrame
    ) -> None:
        """Add missing encounters to the pending table and delete those that have arrived."""
        tagged_keys = union_by_name(
            [
                new_detail.select(ENCOUNTER_KEY),
                pending_keys.withColumn("awaited", lit(True)),
            ]
        )
        keys = tagged_keys.groupBy(ENCOUNTER_KEY).agg(
            (count("awaited") > 0).alias("awaited")
        )
        encounters = self._coverage.warehouse.refreshed()["encounters"].select(
            ENCOUNTER_KEY
        )
        existing_keys = prune_by_key_ranges(encounters, keys, ENCOUNTER_KEY)
        flagged_keys = with_key_exists_flag(
            keys, ENCOUNTER_KEY, existing_keys, "known", NO_SKEW
        )
        self._awaited.merge(
            batch_id, flagged_keys.filter("known = awaited"), delete=col("known")
        )

    def _whole_groups(
        self, new_detail: DataFrame, arrived_keys: DataFrame
    ) -> DataFrame:
        """Return the full netted detail for groups with new rows or a newly arrived encounter.

        Joining on a hash is null-safe. A collision only recomputes an unaffected group.
        """
        group_hash = xxhash64(*GROUP_KEYS).alias("group_hash")
        stored_detail = self._detail.matching(
            union_by_name([new_detail.select(ENCOUNTER_KEY), arrived_keys])
        ).select("*", group_hash)
        affected_groups = union_by_name(
            [
                new_detail,
                lookup(stored_detail, arrived_keys, ENCOUNTER_KEY, "left_semi"),
            ]
        ).select(group_hash)
        return net_charges(
            lookup(stored_detail, affected_groups, "group_hash", "left_semi", NO_SKEW)
        )


def charge_summary_late_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the summary as of the end of the reporting window, then merge late-arriving charges.

    Late rows are applied in one batch per posting month, with null ``posted_at`` rows last.
    ``merge_state`` marks each row of the final table as ``new``, ``changed`` or ``same``.
    Rerunning with the same ``output`` resumes the job; use a new folder for a new ledger load.
    """
    coverage = open_coverage(spark, source, scope)
    output = coverage.warehouse.output_folder(output, "summary")
    summary = StoredChargeSummary(coverage, scope.subfolder(output))
    charges = coverage.within_window(coverage.warehouse.charges(), "service_date_key")
    for batch_id, transactions in _split_posting_batches(charges, scope.end).items():
        summary.apply(batch_id, transactions)
    return summary.table.changes_since(FIRST_BATCH, "merge_state")


def _split_posting_batches(
    charges: DataFrame, cutoff_date: date
) -> dict[int, DataFrame]:
    """Split the charges into numbered batches with one scan of the ledger."""
    posting_date = to_date("posted_at")
    batch_expr = first_match(
        [
            (posting_date.isNull(), UNDATED_BATCH),
            (posting_date <= cutoff_date, FIRST_BATCH),
        ],
        year(posting_date) * 100 + month(posting_date),
    )
    folder = create_scratch_folder(charges.sparkSession, "posting-batches")
    projected = charges.withColumn("posting_batch", batch_expr).drop(
        *SUMMARY_EXCLUDED_COLUMNS
    )
    partitioned = store_partitioned(projected, folder, "posting_batch")
    batch_ids = sorted(map(int, list_partition_folders(charges.sparkSession, folder)))
    return {
        batch_id: partitioned.filter(col("posting_batch") == batch_id)
        for batch_id in batch_ids
    }
