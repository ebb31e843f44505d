"""Test batch job output, failure recovery and idempotency."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.messy import FIRST_DAY, LAST_DAY, make_date_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail_on_call,
    read_table,
    run_sql,
    build_scoped_statement,
    tuples,
    write_warehouse,
)
from wardledger.crosscheck import build_statement
from wardledger.jobs.backfill import report_monthly_backfill
from wardledger.jobs.ledger import (
    ledger_clustered_write,
    ledger_enriched,
    ledger_validated_load,
)
from wardledger.jobs.publish import encounter_charge_report, report_text_export
from wardledger.jobs.staged import StagedRun
from wardledger.jobs.stored_summary import (
    StoredChargeSummary,
    charge_summary_late_merge,
)
from wardledger.jobs.stored_visits import StoredVisits
from wardledger.plans.layout import REPORT_COLUMNS
from wardledger.plans.scope import ReportScope, open_coverage
from wardledger.sources.batch_tables import KeyedTable
from wardledger.sources.calendar import AmbiguousDayError
from wardledger.sources.schemas import BILLING_TRANSACTIONS
from wardledger.sources.warehouse import open_warehouse


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def write_corrupt_file(folder: Path) -> Path:
    """Write an invalid Parquet file to simulate an interrupted write."""
    folder.mkdir(parents=True, exist_ok=True)
    corrupt_file = folder / "part-00000-unfinished.parquet"
    corrupt_file.write_text("not Parquet")
    return corrupt_file


def is_sorted(file: Path, column: str) -> bool:
    values = pq.ParquetFile(file).read([column])[column].to_pylist()
    return values == sorted(values, key=lambda value: (value is not None, value))


def ledger_rows(files: set[Path]) -> list[tuple]:
    columns = BILLING_TRANSACTIONS.names
    return [row for file in files for row in tuples(pq.ParquetFile(file).read(columns))]


def test_publish_fails_on_ambiguous_date_and_preserves_existing_output(spark, tmp_path):
    dates = [*make_date_rows(), {"date_key": 1, "date_value": date(2019, 2, 1)}]
    existing_file = write_corrupt_file(tmp_path / "report")
    folder = write_warehouse(tmp_path / "warehouse", {"dates": dates})
    with pytest.raises(AmbiguousDayError, match="2019-02-01"):
        encounter_charge_report(spark, folder, str(existing_file.parent))
    assert existing_file.exists()


def test_staged_run_does_not_reuse_stages_across_scopes(spark, messy, tmp_path):
    for area in ("10", "10 "):
        scope = ReportScope(service_area=area)
        tables = StagedRun(open_coverage(spark, messy, scope), str(tmp_path)).run(
            "service_departments"
        )
        expected = run_sql(messy, build_scoped_statement("service_departments", scope))
        assert_same_rows(tuples(tables["service_departments"]), tuples(expected))


def compute_reports_per_slice(folder: str) -> list[tuple]:
    """Compute the messy warehouse's report per area and month, appending both to each row."""
    rows = []
    for month in {row["date_value"].replace(day=1) for row in make_date_rows()}:
        month_end = (month + timedelta(31)).replace(day=1) - timedelta(1)
        for area in ("10", "20", "010", "10 ", ""):
            scope = ReportScope(max(month, FIRST_DAY), min(month_end, LAST_DAY), area)
            report = run_sql(folder, build_scoped_statement("report_rows", scope))
            rows += [(*row, area, month) for row in tuples(report)]
    return rows


def test_clustered_write_preserves_all_rows_and_sorts_by_encounter(
    spark, messy, tmp_path
):
    write_corrupt_file(tmp_path / "service_month=1999-01-01")
    ledger_clustered_write(spark, messy, str(tmp_path))
    files = list_data_files(tmp_path)
    assert all(file.parent.name.startswith("service_month=") for file in files)
    assert all(is_sorted(file, "encounter_key") for file in files)
    source_rows = read_table(messy, "billing_transactions")
    assert_same_rows(ledger_rows(files), [tuple(row.values()) for row in source_rows])


def test_validated_load_writes_each_transaction_to_exactly_one_table(
    spark, messy, tmp_path
):
    write_corrupt_file(tmp_path / "destination=quarantine")
    outcomes = ledger_validated_load(spark, messy, str(tmp_path)).collect()
    loaded = ledger_rows(list_data_files(tmp_path / "destination=loaded"))
    quarantined = ledger_rows(list_data_files(tmp_path / "destination=quarantine"))
    source_rows = {
        tuple(row.values()) for row in read_table(messy, "billing_transactions")
    }
    assert_same_rows(loaded + quarantined, source_rows)
    assert {row[0] for row in loaded} == {
        row[0] for row in outcomes if row.outcome == "loaded"
    }


def test_enriched_ledger_overwrites_output_folder(spark, messy, tmp_path):
    write_corrupt_file(tmp_path)
    ledger_enriched(spark, messy, str(tmp_path))
    assert pq.read_table(tmp_path).num_rows == len(
        read_table(messy, "billing_transactions")
    )


def expected_charge_summary(folder: str, condition: str) -> list[tuple]:
    charges_sql = (
        f"FROM billing_transactions WHERE transaction_type = 'Charge' AND {condition}"
    )
    return tuples(
        run_sql(
            folder, build_statement("charge_summary", {"ledger_charges": charges_sql})
        )
    )


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_late_merge_matches_full_recompute_and_flags_changes(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    initial = {
        row[:6]: row
        for row in expected_charge_summary(folder, "posted_at < TIMESTAMP '2019-02-02'")
    }
    expected = [
        (
            *row,
            (
                "new"
                if row[:6] not in initial
                else "same" if initial[row[:6]] == row else "changed"
            ),
        )
        for row in expected_charge_summary(folder, "true")
    ]
    assert {row[-1] for row in expected} == {"new", "same", "changed"}
    assert_same_rows(tuples(charge_summary_late_merge(spark, folder)), expected)


def test_summary_table_stays_readable_after_failed_batch(
    spark, messy, tmp_path, monkeypatch
):
    coverage = open_coverage(spark, messy)
    ledger_df = coverage.warehouse["billing_transactions"]
    early_df = ledger_df.filter("transaction_key < 1200")
    late_df = ledger_df.filter("transaction_key >= 1200")
    summary = StoredChargeSummary(coverage, str(tmp_path))
    summary.apply(0, early_df)
    with fail_on_call(monkeypatch, KeyedTable, "merge"):
        summary.apply(1, late_df)
    write_corrupt_file(tmp_path / "summary" / "batch-000000001")
    assert_same_rows(
        tuples(summary.table.read()),
        expected_charge_summary(messy, "transaction_key < 1200"),
    )

    for batch_id, batch_df in [(1, late_df), (1, late_df), (0, early_df)]:
        StoredChargeSummary(coverage, str(tmp_path)).apply(batch_id, batch_df)
    assert_matches_sql(summary.table.read(), messy, "charge_summary")


def test_visit_updates_are_order_independent_and_idempotent(spark, messy, tmp_path):
    warehouse = open_warehouse(spark, messy)
    visits = StoredVisits(warehouse, str(tmp_path))
    visits.load()
    for remainder in (2, 0, 1, 0):
        visits.apply(
            warehouse["visit_updates"].filter(col("update_key") % 3 == remainder)
        )
    assert_matches_sql(visits.read(), messy, "visits_merge_updates")


@pytest.mark.parametrize(
    "output", ["warehouse", "warehouse/visits.parquet", "warehouse/../"]
)
def test_job_rejects_output_path_that_overlaps_input(spark, tmp_path, output):
    folder = write_warehouse(tmp_path / "warehouse", {})
    with pytest.raises(ValueError, match="holds tables of the warehouse"):
        ledger_clustered_write(spark, folder, f"{tmp_path}/{output}")
