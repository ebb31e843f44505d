"""Test month-close reconciliation, quarantine of undated postings and selective overwrite."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.messy import make_date_rows, to_date_key
from tests.support import ledger_rows, tuples, write_warehouse
from wardledger.jobs import month_close
from wardledger.jobs.month_close import OutOfBalanceError, ledger_month_close

# Synthetic postings. The first predates the date dimension, and none is posted in December.
LEDGER = ledger_rows(
    "posted_at amount transaction_type service_date_key",
    (datetime(2017, 1, 1), 1_000, "Charge", None),
    (datetime(2019, 1, 1), 100, "Charge", to_date_key(date(2018, 12, 31))),
    (datetime(2019, 1, 31, 23, 59), 200, "Charge", to_date_key(date(2019, 1, 1))),
    (datetime(2019, 2, 1), -50, "Payment", None),
    (datetime(2019, 2, 1), -20, "Adjustment", None),
    (datetime(2019, 2, 1), 5, "Refund", None),
    (datetime(2019, 2, 1), 1, None, None),
    (None, 7, "Charge", None),
)
EXPECTED_BALANCES = [
    (date(2018, 11, 1), 1, "Professional", 1_000, 0, 0, 0, 0, 0, 0, 1_000),
    (date(2018, 12, 1), 1, "Professional", 1_000, 0, 0, 0, 0, 0, 0, 1_000),
    (date(2019, 1, 1), 1, "Professional", 1_000, 200, 100, 0, 0, 0, 0, 1_300),
    (date(2019, 2, 1), 1, "Professional", 1_300, 0, 0, -50, -20, 5, 1, 1_236),
]


def run_month_close(spark, folder, ledger, **options) -> list[tuple]:
    tables = {"dates": make_date_rows(), "billing_transactions": ledger}
    source = write_warehouse(folder / f"ledger-of-{len(ledger)}", tables)
    return sorted(
        tuples(ledger_month_close(spark, source, str(folder / "books"), **options))
    )


def test_balances_roll_forward_and_rerun_overwrites_only_requested_month(
    spark, tmp_path
):
    assert run_month_close(spark, tmp_path, LEDGER * 2) == EXPECTED_BALANCES
    assert pq.read_table(tmp_path / "books" / "quarantine")[
        "transaction_key"
    ].to_pylist() == [8]
    january = (date(2019, 1, 1), 1, "Professional", 0, 200, 100, 0, 0, 0, 0, 300)
    assert run_month_close(spark, tmp_path, LEDGER[1:], month=january[0]) == [
        *EXPECTED_BALANCES[:2],
        january,
        EXPECTED_BALANCES[3],
    ]
    with pytest.raises(ValueError, match="2019-03-01"):
        run_month_close(spark, tmp_path, LEDGER, month=date(2019, 3, 1))


def test_failed_reconciliation_writes_no_output(spark, tmp_path, monkeypatch):
    # Inject a fault by dropping the movement category for other transaction types.
    monkeypatch.setattr(month_close, "MOVEMENTS", month_close.MOVEMENTS[:-1])
    with pytest.raises(
        OutOfBalanceError, match="2019-02 closes at 1235.00, not at 1236.00"
    ):
        run_month_close(spark, tmp_path, LEDGER)
    assert not (tmp_path / "books").exists()
