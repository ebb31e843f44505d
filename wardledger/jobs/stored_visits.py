"""A visits table maintained from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardledger.functions.ordering import descending_nulls_last
from wardledger.operators.aggregates import deduplicate, top_row_per_group
from wardledger.operators.joins import lookup
from wardledger.sources.batch_tables import INITIAL_STATE_BATCH, KeyedTable
from wardledger.sources.schemas import LONG, VISITS, schema_of
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

STORED_SCHEMA = StructType([*VISITS, *schema_of(update_key=LONG)])


class StoredVisits:
    """A table with one row per visit, reflecting the update with the highest ``update_key``.

    The result is therefore unaffected by batch boundaries, update order and duplicate updates.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self._warehouse = warehouse
        self._table = KeyedTable(
            warehouse.spark,
            folder,
            STORED_SCHEMA,
            ["visit_key"],
            "update_key",
            "visit_key",
        )

    def load(self) -> None:
        """Write the warehouse's visits as the initial snapshot, unless it already exists."""
        visits = deduplicate(self._warehouse["visits"], "visit_key")
        self._table.merge(
            INITIAL_STATE_BATCH, visits.withColumn("update_key", lit(None))
        )

    def apply(self, updates: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert and delete visits, and return the visit keys referenced by ``updates``."""
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        latest_updates = top_row_per_group(
            updates, "visit_key", descending_nulls_last("update_key")
        )
        return self._table.merge(
            batch_id, latest_updates, delete=self._warehouse.rules.is_deletion()
        )

    def read(
        self, through: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read visits as of batch ``through`` (default: latest), optionally filtered by ``keys``."""
        return (
            self._table.read(through)
            if keys is None
            else self._table.matching(keys, through)
        )

    def of_encounters(self, encounter_keys: DataFrame) -> DataFrame:
        """Return the visits that currently belong to the given encounters."""
        visits = self._table.matching(self._table.keys_ever_matching(encounter_keys))
        return lookup(visits, encounter_keys, "encounter_key", "left_semi")


def visits_merge_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply closures, corrections, late entries and deletions to the visits, and return them.

    ``update_key`` identifies the update that produced each row, and is null if never updated.
    """
    warehouse = open_warehouse(spark, source)
    visits = StoredVisits(warehouse, warehouse.output_folder(output, "visits"))
    visits.load()
    visits.apply(warehouse["visit_updates"])
    return visits.read()
