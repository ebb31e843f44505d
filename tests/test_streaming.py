"""Tests that streams restart without losing or double-counting rows, in any arrival order."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.messy import make_date_rows, to_date_key, generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail_on_call,
    read_table,
    run_sql,
    tuples,
    write_table,
    write_warehouse,
)
from wardledger.crosscheck import build_statement
from wardledger.sources.warehouse import MissingColumnError, open_warehouse
from wardledger.streaming.aggregates import (
    DailyChargeTotals,
    EncounterCategories,
    ReversalAlerts,
)
from wardledger.streaming.billing import LedgerIngest, LiveChargeSummary
from wardledger.streaming.feeds import Feed, create_replay_feed
from wardledger.streaming.report import LiveReport
from wardledger.streaming.visits import ClosureChargeMatches, OpenEncounters

JOBS = {
    "stream_charge_summary": LiveChargeSummary,
    "stream_ledger_ingest": LedgerIngest,
    "stream_daily_charge_totals": DailyChargeTotals,
    "stream_encounter_category": EncounterCategories,
    "stream_reversal_alerts": ReversalAlerts,
    "stream_open_encounters": OpenEncounters,
    "stream_closure_charge_match": ClosureChargeMatches,
}
NOON = datetime(2019, 4, 1, 12)


def append_feed_file(folder: Path, table: str, rows: list[dict]) -> Feed:
    """Append a file to a feed that is read one file per micro-batch, in arrival order."""
    folder = folder / table
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    file = folder / f"delivery-{file_index}.parquet"
    write_table(file, table, rows)
    os.utime(file, (file_index, file_index))
    return Feed(table, str(folder), files_per_batch=1)


def charge(key: int, amount: int, posted_at: datetime) -> dict:
    return {
        "transaction_key": key,
        "encounter_key": 1,
        "department_key": 1,
        "transaction_type": "Charge",
        "billing_system": "Professional",
        "amount": Decimal(amount),
        "posted_at": posted_at,
    }


@pytest.mark.parametrize("name", JOBS)
def test_written_but_uncommitted_batch_is_not_double_counted(
    spark, messy, tmp_path, monkeypatch, name
):
    job_cls = JOBS[name]
    output = str(tmp_path / "output")
    for part in range(3):
        feeds = [
            append_feed_file(tmp_path, t, read_table(messy, t)[part::3])
            for t in job_cls.feed_tables
        ]
    with fail_on_call(monkeypatch, job_cls, "store", call=2, after=True):
        job_cls(spark, messy, output).catch_up(*feeds)
    assert_matches_sql(job_cls(spark, messy, output).catch_up(*feeds), messy, name)


def test_open_encounters_recovers_from_failure_between_visit_and_count_writes(
    spark, messy, tmp_path, monkeypatch
):
    with fail_on_call(monkeypatch, OpenEncounters, "_store_counts", call=3):
        OpenEncounters(spark, messy, str(tmp_path)).replay_history()
    resumed_df = OpenEncounters(spark, messy, str(tmp_path)).replay_history()
    assert_matches_sql(resumed_df, messy, "stream_open_encounters")


def test_summary_includes_charges_once_late_encounter_arrives(spark, messy, tmp_path):
    tables = generate_messy_tables()
    feed_table = "billing_transactions"
    incomplete_tables = tables | {"encounters": tables["encounters"][::2]}
    warehouse = write_warehouse(tmp_path / "source", incomplete_tables)
    job = LiveChargeSummary(spark, warehouse, str(tmp_path / "output"))
    initial_df = job.catch_up(
        append_feed_file(tmp_path, feed_table, tables[feed_table])
    )
    initial_count = assert_matches_sql(initial_df, warehouse, "charge_summary")
    write_table(
        Path(warehouse, "encounters.parquet"), "encounters", tables["encounters"]
    )
    updated_df = job.catch_up(append_feed_file(tmp_path, feed_table, []))
    assert assert_matches_sql(updated_df, messy, "charge_summary") > initial_count


def report_with_merged_visits(folder: Path, tables: dict) -> list[tuple]:
    merged_visits = run_sql(
        write_warehouse(folder, tables), build_statement("visits_merge_updates")
    )
    warehouse = write_warehouse(folder, tables | {"visits": merged_visits.to_pylist()})
    return tuples(run_sql(warehouse, build_statement("report_rows")))


def test_first_visit_retracts_non_visit_rows_and_deleting_it_restores_them(
    spark, messy, tmp_path
):
    tables = generate_messy_tables() | {"visit_updates": []}
    job = LiveReport(spark, messy, str(tmp_path / "output"))
    feeds = [append_feed_file(tmp_path, name, tables[name]) for name in job.feed_tables]
    initial_rows = tuples(job.catch_up(*feeds))
    non_visit_key = (
        job.table.read().filter("appointment_status IS NULL").first().encounter_key
    )
    update = {
        "update_key": 1,
        "visit_key": -99,
        "operation": "upsert",
        "encounter_key": non_visit_key,
    }
    append_feed_file(tmp_path, "visit_updates", [update])
    assert_same_rows(
        tuples(job.catch_up(*feeds)),
        [row for row in initial_rows if row[-1] != non_visit_key],
    )
    append_feed_file(
        tmp_path,
        "visit_updates",
        [{"update_key": 2, "visit_key": -99, "operation": "delete"}],
    )
    assert_same_rows(tuples(job.catch_up(*feeds)), initial_rows)


def test_late_charges_retract_alerts(spark, empty, tmp_path):
    job = ReversalAlerts(spark, empty, str(tmp_path / "output"))
    reversals = [charge(key, -5, NOON) for key in range(3)]
    alerts_df = job.catch_up(
        append_feed_file(tmp_path, "billing_transactions", reversals)
    )
    window_starts = [NOON.date() - timedelta(days_back) for days_back in range(7)]
    assert_same_rows(
        tuples(alerts_df), [(1, start, 3, 3, -15) for start in window_starts]
    )

    # The reversal rate is exactly 5% (3 of 60) in every 7-day window that includes the previous day.
    late_charges = [charge(key, 5, NOON - timedelta(1)) for key in range(3, 60)]
    alerts_df = job.catch_up(
        append_feed_file(tmp_path, "billing_transactions", late_charges)
    )
    assert tuples(alerts_df) == [(1, NOON.date(), 3, 3, -15)]


def test_unmatched_closure_is_retained_until_matching_charge_arrives(spark, tmp_path):
    warehouse = write_warehouse(tmp_path / "warehouse", {"dates": make_date_rows()})
    job = ClosureChargeMatches(spark, warehouse, str(tmp_path / "output"))
    closure = {
        "update_key": 7,
        "visit_key": 1,
        "operation": "upsert",
        "encounter_key": 1,
        "closed": 1,
        "changed_at": NOON,
        "closed_date_key": to_date_key(date(2019, 4, 1)),
    }
    epsilon = timedelta(microseconds=1)
    window_end = NOON + timedelta(hours=72)
    updates_feed = append_feed_file(tmp_path, "visit_updates", [closure])
    out_of_window = [charge(1, 5, NOON - epsilon), charge(2, 5, window_end + epsilon)]
    unmatched_df = job.catch_up(
        updates_feed, append_feed_file(tmp_path, "billing_transactions", out_of_window)
    )
    assert tuples(unmatched_df) == [(7, None, 1, NOON, None, None)]

    in_window = [charge(3, 5, NOON), charge(4, 6, window_end)]
    matched_df = job.catch_up(
        updates_feed, append_feed_file(tmp_path, "billing_transactions", in_window)
    )
    assert_same_rows(
        tuples(matched_df), [(7, 3, 1, NOON, NOON, 5), (7, 4, 1, NOON, window_end, 6)]
    )


def test_single_file_is_replayed_in_multiple_batches(spark, messy, tmp_path):
    query = LedgerIngest(spark, messy).start(
        create_replay_feed(
            open_warehouse(spark, messy),
            "billing_transactions",
            str(tmp_path),
            batches=3,
        )
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2


def test_multi_file_table_is_replayed_in_place(spark, messy, tmp_path):
    table_path = tmp_path / "visit_updates.parquet"
    open_warehouse(spark, messy)["visit_updates"].repartition(6).write.parquet(
        str(table_path)
    )
    feed = create_replay_feed(
        open_warehouse(spark, tmp_path), "visit_updates", str(tmp_path / "copy")
    )
    assert feed == Feed("visit_updates", str(table_path), files_per_batch=2)


def test_feed_with_missing_column_raises(spark, messy, tmp_path):
    feed = Feed("visit_updates", str(tmp_path / "feed"))
    open_warehouse(spark, messy)[feed.table].drop("closed").write.parquet(feed.folder)
    with pytest.raises(MissingColumnError, match="closed"):
        feed.read(spark)


def test_running_stream_ingests_new_files_from_initially_empty_feed(
    spark, empty, tmp_path
):
    (tmp_path / "billing_transactions").mkdir()
    feed = Feed("billing_transactions", str(tmp_path / "billing_transactions"))
    job = LedgerIngest(spark, empty, str(tmp_path / "output"))
    query = job.start(feed, every="200 milliseconds")
    try:
        write_table(tmp_path / "sent.parquet", feed.table, [charge(1, 5, NOON)] * 2)
        (tmp_path / "sent.parquet").rename(Path(feed.folder, "arrived.parquet"))
        # The first call may return after a trigger that listed the folder before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(job.table.read().select("transaction_key", "posting_date")) == [
        (1, NOON.date())
    ]
