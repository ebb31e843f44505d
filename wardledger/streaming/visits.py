"""Streaming jobs on the visit change feed: open encounter counts and closure-to-charge matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardledger.jobs.stored_visits import StoredVisits
from wardledger.operators.joins import lookup
from wardledger.operators.unions import union_by_name
from wardledger.plans.encounters import closeable_visits
from wardledger.sources.batch_tables import INITIAL_STATE_BATCH, AppendTable, KeyedTable
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.schemas import AMOUNT, LONG, TIMESTAMP, schema_of
from wardledger.sources.warehouse import Source
from wardledger.streaming.feeds import Feed
from wardledger.streaming.job import StreamJob

MATCH_WINDOW_DAYS = 3

COUNTS_SCHEMA = schema_of(
    department_key=LONG, closeable_encounters=LONG, open_encounters=LONG
)
MATCH_SCHEMA = schema_of(
    update_key=LONG,
    transaction_key=LONG,
    encounter_key=LONG,
    changed_at=TIMESTAMP,
    posted_at=TIMESTAMP,
    amount=AMOUNT,
)
EVENT_SCHEMA = schema_of(
    **{field.name: field.dataType for field in MATCH_SCHEMA}, slot=LONG
)
CLOSURE_COLUMNS = ("update_key", "encounter_key", "changed_at")
CHARGE_COLUMNS = ("transaction_key", "posted_at", "amount")


class OpenEncounters(StreamJob):
    """Incrementally maintain closeable and open encounter counts per department.

    Each micro-batch subtracts the previous state of its changed visits from the counts and adds
    their new state, so unchanged visits are never recounted.
    """

    feed_tables = ("visit_updates",)

    def __init__(self, spark: SparkSession, source: Source, folder: str | None = None):
        super().__init__(spark, source, folder)
        self._visits = StoredVisits(self.warehouse, f"{self.folder}/visits")
        self.table = KeyedTable(
            spark, f"{self.folder}/table", COUNTS_SCHEMA, ["department_key"]
        )

    def start(self, *feeds: Feed, every: str | None = None) -> StreamingQuery:
        self._visits.load()
        self._store_counts(
            INITIAL_STATE_BATCH,
            self._tally(self._visits.read(INITIAL_STATE_BATCH), sign=1),
        )
        return super().start(*feeds, every=every)

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        changed_keys = self._visits.apply(batch_df, batch_id)
        self._store_counts(
            batch_id,
            self.table.read(),
            self._tally(self._visits.read(batch_id - 1, changed_keys), sign=-1),
            self._tally(self._visits.read(batch_id, changed_keys), sign=1),
        )

    def _tally(self, visits: DataFrame, sign: int) -> DataFrame:
        return closeable_visits(visits, self.warehouse).select(
            "department_key",
            lit(sign).alias("closeable_encounters"),
            when(col("closed") == 0, sign).otherwise(0).alias("open_encounters"),
        )

    def _store_counts(self, batch_id: int, *partial_counts: DataFrame) -> None:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("closeable_encounters", "open_encounters")
        ]
        counts = union_by_name(partial_counts).groupBy("department_key").agg(*sum_exprs)
        self.table.merge(batch_id, counts, delete=col("closeable_encounters") == 0)


class ClosureChargeMatches(StreamJob):
    """Left join visit closures to the professional charges posted up to three days after them.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay
    the most recent closures. Instead, both sides are appended to an event log and each micro-batch
    is joined against it. An unmatched closure is stored as a placeholder row with null charge
    columns until its first match replaces it.
    """

    feed_tables = ("visit_updates", "billing_transactions")

    def __init__(self, spark: SparkSession, source: Source, folder: str | None = None):
        super().__init__(spark, source, folder)
        self._events = AppendTable(spark, f"{self.folder}/events", EVENT_SCHEMA, "slot")
        merge_keys = ["update_key", "transaction_key"]
        self.table = KeyedTable(spark, f"{self.folder}/table", MATCH_SCHEMA, merge_keys)

    def transform(self, updates: DataFrame, transactions: DataFrame) -> DataFrame:
        """Union closure and charge events, with one row per three-day bucket they can match in.

        Including the time bucket (`slot`) in the join key avoids a Cartesian product of all the
        closures and charges of a long-running encounter.
        """
        closed_updates = updates.filter(
            ~self.rules.is_deletion() & (col("closed") == 1)
        )
        bucket = _get_time_bucket("changed_at")
        closures = (
            with_calendar_date(
                closed_updates,
                self.warehouse["dates"],
                "closed_date_key",
                "closed_date",
            )
            .filter(to_date("changed_at") == col("closed_date"))
            .select(*CLOSURE_COLUMNS, explode(array(bucket, bucket + 1)).alias("slot"))
        )
        charges = transactions.filter(
            self.rules.is_charge() & self.rules.is_professional()
        ).select(
            "encounter_key",
            *CHARGE_COLUMNS,
            _get_time_bucket("posted_at").alias("slot"),
        )
        return union_by_name([closures, charges]).filter(
            "encounter_key > 0 AND slot IS NOT NULL"
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        new_events = self._events.append(batch_id, batch_df.distinct())
        prior_events = self._events.matching(
            new_events.select("slot"), through=batch_id - 1
        )
        matches = _match_closures_to_charges(
            new_events, prior_events.unionByName(new_events)
        ).unionByName(_match_closures_to_charges(prior_events, new_events))
        # Each match also emits a tombstone to delete its closure's placeholder row.
        charge_exprs = {
            name: when(~col("withdrawn"), col(name)) for name in CHARGE_COLUMNS
        }
        exploded_matches = matches.withColumn("withdrawn", explode(lit([False, True])))
        match_changes = exploded_matches.withColumns(charge_exprs)
        placeholders = _select_closures(new_events).withColumn("withdrawn", lit(False))
        changes = union_by_name([match_changes, placeholders]).groupBy(
            MATCH_SCHEMA.names
        )
        self.table.merge(
            batch_id,
            changes.agg(F.max("withdrawn").alias("withdrawn")),
            delete=col("withdrawn"),
        )


def stream_open_encounters(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay visit updates and return closeable and open encounter counts per department."""
    return OpenEncounters(spark, source, output_dir).replay_history()


def stream_closure_charge_match(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the visit and billing feeds and return closures left joined to subsequent charges."""
    return ClosureChargeMatches(spark, source, output_dir).replay_history()


def _get_time_bucket(timestamp_col: str) -> Column:
    return floor(unix_date(to_date(timestamp_col)) / MATCH_WINDOW_DAYS)


def _select_closures(events: DataFrame) -> DataFrame:
    return events.filter(isnotnull("update_key")).select(*CLOSURE_COLUMNS, "slot")


def _match_closures_to_charges(
    closure_events: DataFrame, charge_events: DataFrame
) -> DataFrame:
    charges = charge_events.filter(isnotnull("transaction_key"))
    charges = charges.select("encounter_key", "slot", *CHARGE_COLUMNS)
    return lookup(
        charges, _select_closures(closure_events), ["encounter_key", "slot"]
    ).filter(
        f"posted_at BETWEEN changed_at AND changed_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    )
