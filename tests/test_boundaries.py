"""Boundary tests for the analytics rules, with hand-computed results. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.messy import make_date_rows, to_date_key
from tests.support import assert_same_rows, ledger_rows, tuples, write_warehouse
from tests.test_report_cases import dimensions
from wardledger.analytics.accounts import receivables_aging
from wardledger.analytics.attendance import no_show_follow_up
from wardledger.analytics.closure import open_backlog_daily
from wardledger.analytics.patients import care_episodes
from wardledger.analytics.revenue import charges_by_provider_version
from wardledger.analytics.scorecards import department_scorecard
from wardledger.analytics.trends import daily_charge_trend
from wardledger.analytics.variance import charge_variance_bridge
from wardledger.audits.charge_entry import duplicate_charges, unit_price_outliers
from wardledger.extracts.totals import largest_charges

COMPLETED, NO_SHOW = 1, 3
CONTACT = {
    "row_count": 1,
    "visit_type": "Checkup",
    "encounter_type": "Office Visit",
    "patient_durable_key": 1,
    "provider_durable_key": 1,
    "department_key": 1,
    "profile_key": COMPLETED,
}


def day(month: int, day_of_month: int) -> int:
    return to_date_key(date(2019, month, day_of_month))


def contacts(columns: str, *rows: tuple) -> list[dict]:
    """Build visit or encounter rows keyed 1, 2, ..., overriding defaults for the given columns."""
    return [
        CONTACT
        | {"visit_key": key, "encounter_key": key}
        | dict(zip(columns.split(), row))
        for key, row in enumerate(rows, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        all_tables = {**dimensions(), "dates": make_date_rows(), **tables}
        return tuples(query(spark, write_warehouse(tmp_path, all_tables)))

    return run_query


def test_aging_applies_reversals_to_original_charge_and_payments_fifo(run):
    december = datetime(2018, 12, 1)
    february = datetime(2019, 2, 28)
    march = datetime(2019, 3, 1)
    ledger = ledger_rows(
        "account_key amount posted_at corrects_key transaction_type",
        # Account 1: the newer charge is reversed, so the older one remains unpaid.
        (1, 100, december, None),
        (1, 100, march, None),
        (1, -100, march, 2),
        # Account 2: a partial payment that is then partially refunded.
        (2, 100, december, None),
        (2, 50, february, None),
        (2, -120, march, None, "Payment"),
        (2, 5, march, None, "Refund"),
        # Account 3: reversed and reposted at a different price; paid after the as-of date.
        (3, 100, december, None),
        (3, -100, february, 8),
        (3, 80, february, 8),
        (3, -80, datetime(2019, 4, 1), None, "Payment"),
    )
    assert_same_rows(
        run(receivables_aging, billing_transactions=ledger * 2),
        [(1, 100, 0, 0, 0, 100), (2, 35, 5, 30, 0, 0), (3, 80, 0, 80, 0, 0)],
    )


def test_new_episode_starts_only_when_gap_exceeds_30_days(run):
    encounters = contacts("date_key", (day(1, 1),), (day(1, 31),), (day(3, 3),))
    ledger = ledger_rows("encounter_key amount", (1, 10), (2, 5), (2, None))
    assert_same_rows(
        run(care_episodes, encounters=encounters, billing_transactions=ledger * 2),
        [
            (1, 1, date(2019, 1, 1), date(2019, 1, 31), 2, 30),
            (1, 2, date(2019, 3, 3), date(2019, 3, 3), 1, 0),
        ],
    )


def test_price_at_threshold_is_not_outlier_and_half_cents_round_up(run):
    typical_charges = [("A", 10, 1)] * 3
    boundary_charges = [
        ("A", 50, 1),
        ("A", "100.01", 2),
        ("A", "3.99", 2),
        ("A", "1.99", 1),
    ]
    small_sample_charges = [("B", 1, 1)] * 3 + [("B", 999, 1)]
    ledger = ledger_rows(
        "procedure_code amount quantity",
        *typical_charges,
        *boundary_charges,
        *small_sample_charges,
    )
    assert_same_rows(
        run(unit_price_outliers, billing_transactions=ledger * 2),
        [
            (5, "A", Decimal("50.01"), 10, 7, "high"),
            (7, "A", Decimal("1.99"), 10, 7, "low"),
        ],
    )


def test_open_backlog_excludes_visit_on_close_date(run):
    visits = contacts(
        "date_key closed closed_date_key",
        (day(3, 20), 1, day(3, 20)),
        (day(3, 21), 1, day(3, 19)),
        (day(3, 22), 1, None),
        (day(3, 29), 1, day(3, 31)),
        (day(3, 30), 0, None),
    )
    assert_same_rows(
        run(open_backlog_daily, visits=visits * 2),
        [
            (1, date(2019, 3, 29), 1, 0),
            (1, date(2019, 3, 30), 2, 1),
            (1, date(2019, 3, 31), 1, 1),
        ],
    )


def test_no_show_follow_up_excludes_same_day_visits(run):
    visits = contacts(
        "profile_key date_key time_key provider_durable_key",
        (NO_SHOW, day(1, 5), 900, 1),
        (COMPLETED, day(1, 5), 1500, 1),
        (COMPLETED, day(1, 8), None, 1),
        (COMPLETED, day(1, 8), 1600, 2),
        (NO_SHOW, day(1, 8), 800, 1),
    )
    assert_same_rows(
        run(no_show_follow_up, visits=visits),
        [
            (1, 1, date(2019, 1, 5), 4, 3, False),
            (5, 1, date(2019, 1, 8), None, None, None),
        ],
    )


def test_corrected_charge_is_not_flagged_as_duplicate(run):
    charges = (
        [("A", 10, None)] * 3 + [("A", -10, 1)] + [("B", 5, None)] * 2 + [("B", -5, 6)]
    )
    ledger = ledger_rows(
        "procedure_code amount corrects_key", *charges, *[(None, 7, None)] * 2
    )
    assert run(duplicate_charges, billing_transactions=ledger * 2) == [
        (3, 2, 1, "A", 10, 2)
    ]


def test_highest_provider_key_breaks_valid_from_ties(run):
    valid_from_by_specialty = {
        "Undated": None,
        "Lower": date(2019, 1, 10),
        "Higher": date(2019, 1, 10),
    }
    providers = [
        {
            "provider_key": key,
            "durable_key": 1,
            "specialty": specialty,
            "valid_from": valid_from,
        }
        | {"is_current": int(valid_from is None)}
        for key, (specialty, valid_from) in enumerate(valid_from_by_specialty.items())
    ]
    ledger = ledger_rows(
        "service_date_key amount", (day(1, 9), 1), (day(1, 10), 2), (None, 4)
    )
    assert_same_rows(
        run(
            charges_by_provider_version,
            providers=providers,
            billing_transactions=ledger,
        ),
        [(None, "Undated", 2, 5), ("Higher", "Undated", 1, 2)],
    )


def test_rolling_week_includes_days_without_charges_and_month_to_date_resets(run):
    charges = [(day(1, 28), 10), (day(2, 4), 1), (day(2, 4), 0)]
    ledger = ledger_rows("service_date_key amount", *charges)
    assert sorted(run(daily_charge_trend, billing_transactions=ledger)) == [
        (1, date(2019, 1, 28), 1, 10, 10, 10, None),
        *[
            (1, date(2019, 1, day_of_month), 0, 0, 10, 10, None)
            for day_of_month in (29, 30, 31)
        ],
        *[
            (1, date(2019, 2, day_of_month), 0, 0, 10, 0, None)
            for day_of_month in (1, 2, 3)
        ],
        (1, date(2019, 2, 4), 1, 1, 1, 1, 10),
    ]


def test_null_label_is_not_treated_as_subtotal(run):
    _, named_department, _ = dimensions()["departments"]
    unnamed_department = named_department | {
        "department_key": 5,
        "name": None,
        "location_name": None,
    }
    visits = contacts(
        "date_key department_key closed", (day(1, 5), 1, 0), (day(1, 5), 5, 1)
    )
    assert_same_rows(
        run(
            department_scorecard,
            departments=[named_department, unnamed_department],
            visits=visits,
            encounters=visits,
        ),
        [
            ("department", "Main [L1]", "Clinic [D1]", 1, 1, 1, 1, 1, 1, 0, 0, 0, 1.0),
            ("location", "Main [L1]", None, 1, 1, 1, 1, 1, 1, 0, 0, 0, 1.0),
            ("department", None, None, 1, 1, 1, 0, 1, 1, 0, 0, 0, 0.0),
            ("location", None, None, 1, 1, 1, 0, 1, 1, 0, 0, 0, 0.0),
            ("total", None, None, 2, 2, 2, 1, 2, 1, 0, 0, 0, 0.5),
        ],
    )


def test_variance_splits_into_volume_mix_price_and_residual(run):
    ledger = ledger_rows(
        "service_department_key service_date_key procedure_code quantity amount",
        # Volume doubles and the mix shifts to the costlier code, whose price rises from 30 to 31.
        (1, day(1, 5), "A", 1, 10),
        (1, day(1, 5), "B", 1, 30),
        (1, day(1, 5), "stopped", 1, 7),
        (1, day(2, 5), "A", 1, 10),
        (1, day(2, 5), "B", 3, 93),
        (1, day(2, 5), None, 1, 2),
        # Half of -0.05 rounds away from zero to -0.03.
        (None, day(1, 5), "A", 2, "-0.05"),
        (None, day(2, 5), "A", 1, 0),
        # Just under half a cent, which double rounding would incorrectly round up.
        (2, day(1, 5), "A", 20_000_001, "0.01"),
        (2, day(2, 5), "A", 10_000_000, 0),
    )
    february, cent = date(2019, 2, 1), Decimal("0.01")
    assert_same_rows(
        run(charge_variance_bridge, billing_transactions=ledger * 2),
        [
            (february, 1, "Professional", 47, 105, 40, 20, 3, -5),
            (february, None, "Professional", -5 * cent, 0, 2 * cent, 0, 3 * cent, 0),
            (february, 2, "Professional", cent, 0, -cent, 0, 0, 0),
        ],
    )


def test_largest_charges_ranks_heavily_duplicated_row_once(run):
    ledger = ledger_rows("amount", *[(5,)] * 150, (9,))
    actual = run(largest_charges, billing_transactions=ledger + ledger[-1:] * 300)
    assert [row[0] for row in actual] == [151, *range(1, 100)]
