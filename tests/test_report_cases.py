"""Report tests using a hand-computed baseline visit, with one variation per case."""

from datetime import date
from decimal import Decimal

import pytest

from tests.messy import make_date_rows, to_date_key
from tests.support import write_warehouse
from wardledger.plans.charges import charge_detail, charge_summary, ranked_accounts
from wardledger.plans.layout import COUNTER_COLUMNS, REPORT_SCHEMA
from wardledger.plans.report import report_rows
from wardledger.plans.scope import ReportScope

BOTH = "2 - Both HB and PB"
PB_ONLY = "1 - PB Only"
NEITHER = "0 - Neither HB nor PB"
MID_JANUARY = to_date_key(date(2019, 1, 15))
LAST_DAY = to_date_key(date(2019, 2, 1))
DAY_BEFORE = to_date_key(date(2018, 12, 31))
DAY_AFTER = to_date_key(date(2019, 2, 2))

# The baseline visit's nine charges, as (billing system, account, code, amount, quantity).
CHARGES = [
    ("Professional", 11, "A", 100, 1),
    ("Professional", 11, "B", 40, 1),
    ("Professional", 11, "D", 0, 1),
    ("Professional", 12, "A", 120, 1),
    ("Professional", 12, "C", 30, 1),
    ("Professional", 12, "C", -30, -1),
    ("Hospital", -1, "E&M", 500, 2),
    ("Hospital", 21, None, 50, 1),
    ("Other", 31, "F", 7, 1),
]

# Per-case overrides for the visit, all charges, hospital charges only, or the charge list itself.
CASES = {
    "plain": {},
    "on the last day": {
        "visit": {"date_key": LAST_DAY},
        "all": {"service_date_key": LAST_DAY},
    },
    "after the window": {
        "visit": {"date_key": DAY_AFTER},
        "all": {"service_date_key": DAY_AFTER},
    },
    "visit before the window": {"visit": {"date_key": DAY_BEFORE}},
    "null visit type": {"visit": {"visit_type": None}},
    "canceled": {"visit": {"profile_key": 2}},
    "no show": {"visit": {"profile_key": 3}},
    "status in lower case": {"visit": {"profile_key": 4}},
    "null closed flag": {"visit": {"closed": None}},
    "hospital encounter": {"visit": {"encounter_type": "Hospital Encounter"}},
    "no visit": {"visit": None},
    "encounter zero": {"key": 0},
    "foreign provider zero": {"visit": {"provider_durable_key": 0}},
    "placeholder provider": {"visit": {"provider_durable_key": -1}},
    "biller without type": {"all": {"billing_provider_durable_key": 2}},
    "served by an APP": {"all": {"service_provider_durable_key": 3}},
    "null service provider": {"all": {"service_provider_durable_key": None}},
    "department zero": {
        "visit": {"department_key": 0},
        "all": {"service_department_key": 0},
    },
    "hospital work elsewhere": {"hospital": {"service_department_key": 2}},
    "two current patients": {
        "visit": {"patient_durable_key": 2},
        "all": {"patient_durable_key": 2},
    },
    "visit for a former patient": {"visit": {"patient_durable_key": 3}},
    "third system only": {"charges": CHARGES[8:]},
    "fully reversed": {"charges": CHARGES[4:6]},
    "tied accounts": {
        "charges": [("Professional", 12, "B", 5, 1), ("Professional", 11, "A", 5, 1)]
    },
}


def dimensions() -> dict:
    """Build synthetic dimension tables, including departments, providers, patients and accounts."""
    statuses = ["Completed", "Canceled", "No Show", "completed"]
    providers = [
        (-1, "*Unspecified", None, "other"),
        (0, "*Unknown", "Physician", "other"),
        (1, "Doctor", "Physician", "provider"),
        (2, "Biller", None, "provider"),
        (3, "Nurse", "Nurse Practitioner", "provider"),
    ]
    return {
        "dates": make_date_rows(),
        "appointment_profiles": [
            {"profile_key": key, "status": status}
            for key, status in enumerate(statuses, 1)
        ],
        "departments": [
            {
                "department_key": key,
                "department_id": f"D{key}",
                "name": "Clinic",
                "id_type": "department",
                "service_area_id": area,
                "location_id": "L1",
                "location_name": "Main",
            }
            for key, area in enumerate(["10", "10", "20"])
        ],
        "providers": [
            {
                "provider_key": key,
                "durable_key": key,
                "provider_id": f"P{key}",
                "name": name,
                "provider_type": provider_type,
                "id_type": id_type,
                "is_current": 1,
            }
            for key, name, provider_type, id_type in providers
        ],
        "patients": [
            {"durable_key": key, "mrn": f"M{key}", "is_current": is_current}
            for key, is_current in [(1, 1), (1, 0), (2, 1), (2, 1), (3, 0)]
        ],
        "accounts": [
            {"account_key": key, "account_id": f"A{key}"}
            for key in (-1, 11, 12, 21, 31)
        ],
    }


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    """Write a warehouse with one encounter per case, using the case name as the encounter ID."""
    tables = {
        **dimensions(),
        "encounters": [],
        "visits": [],
        "billing_transactions": [],
    }
    for case_number, (name, case) in enumerate(CASES.items(), 1):
        key = case.get("key", case_number)
        shared_keys = {
            "encounter_key": key,
            "patient_durable_key": 1,
            "department_key": 1,
        }
        encounter = {
            **shared_keys,
            "encounter_id": name,
            "id_type": "encounter:Contact",
            "date_key": MID_JANUARY,
            "provider_durable_key": 1,
            "encounter_type": "Office Visit",
            "visit_type": "FOLLOW UP",
            "row_count": 1,
        }
        tables["encounters"].append(encounter)
        if (overrides := case.get("visit", {})) is not None:
            booking = {
                "profile_key": 1,
                "closed": 0,
                "time_key": 900,
                "pb_account_id": "own",
            }
            tables["visits"].append(
                {**encounter, "visit_key": case_number, **booking, **overrides}
            )
        for system, account, code, amount, quantity in case.get("charges", CHARGES):
            charge = {
                **shared_keys,
                "transaction_key": len(tables["billing_transactions"]),
                "service_date_key": MID_JANUARY,
                "service_provider_durable_key": 1,
                "billing_provider_durable_key": 1,
                "service_department_key": 1,
                "billing_system": system,
                "account_key": account,
                "procedure_code": code,
                "transaction_type": "Charge",
                "amount": Decimal(amount),
                "quantity": quantity,
            }
            charge |= case.get("all", {}) | case.get(system.lower(), {})
            tables["billing_transactions"].append(charge)
    return write_warehouse(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module")
def rows_of(spark, cases):
    """Return a function that maps a case name to its (appointment rows, charge rows)."""
    rows = report_rows(spark, cases).collect()
    return lambda case: tuple(
        [
            row
            for row in rows
            if (row.encounter_id, row.record_type) == (case, record_type)
        ]
        for record_type in ("Appointments", "Charges")
    )


def get_counters(row) -> tuple:
    return tuple(row[name] for name in COUNTER_COLUMNS)


def test_report_matches_declared_schema(spark, cases):
    assert (
        report_rows(spark, cases).schema.simpleString() == REPORT_SCHEMA.simpleString()
    )


def test_baseline_visit_values(rows_of):
    [appointment], [charge] = rows_of("plain")
    assert appointment.appointment_type == "Contact"
    assert (
        appointment.appt_provider
        == appointment.provider_search
        == "Doctor [P1] - Physician"
    )
    assert (appointment.department, appointment.location) == (
        "Clinic [D1]",
        "Main [L1]",
    )
    assert (appointment.status_sort_label, appointment.closed_yn) == (
        "1 - Completed",
        "N",
    )
    assert (appointment.pb_account_id, appointment.total_amount) == ("own", None)
    assert get_counters(appointment) == (1, 1, 1, 1)

    assert (charge.pb_amount, charge.pb_count, charge.pb_quantity) == (260, 5, 4)
    assert (charge.pb_codes, charge.pb_account_id) == ("A, A, B, D", "A11")
    assert (charge.hb_amount, charge.hb_count, charge.hb_quantity) == (550, 2, 3)
    assert (charge.hb_codes, charge.hb_account_id) == ("E&M", None)
    assert (charge.total_amount, charge.app_service_yn) == (810, "N")
    assert get_counters(charge) == (0, 0, 0, 0)
    assert appointment.charge_category == charge.charge_category == BOTH


def test_baseline_visit_row_counts_per_stage(spark, cases):
    stages = (charge_detail, ranked_accounts, charge_summary)
    assert [
        stage(spark, cases).filter("encounter_key = 1").count() for stage in stages
    ] == [8, 5, 1]


@pytest.mark.parametrize(
    ("case", "appointments", "charges"),
    [
        ("on the last day", 1, 1),
        ("after the window", 0, 0),
        ("visit before the window", 0, 0),
        ("null visit type", 0, 0),
        ("canceled", 0, 0),
        ("encounter zero", 1, 0),
        ("foreign provider zero", 0, 0),
        ("null service provider", 1, 0),
        ("department zero", 2, 4),
        ("two current patients", 2, 2),
        ("visit for a former patient", 0, 1),
    ],
)
def test_row_counts_per_case(rows_of, case, appointments, charges):
    assert tuple(map(len, rows_of(case))) == (appointments, charges)


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        (
            "no show",
            {"charge_category": None, "encounter_count": None, "open_encounters": None},
        ),
        ("status in lower case", {"status_group": 5, "status_sort_label": "completed"}),
        (
            "null closed flag",
            {"closed_yn": "N/A", "closeable_encounters": 1, "open_encounters": 0},
        ),
        ("hospital encounter", {"encounter_count": 1, "closeable_encounters": 0}),
        (
            "no visit",
            {"appointment_time_key": None, "closed_yn": None, "encounter_count": 1},
        ),
        ("encounter zero", {"charge_category": NEITHER}),
        ("placeholder provider", {"appt_provider": "*Unspecified"}),
        ("null service provider", {"charge_category": BOTH}),
        ("hospital work elsewhere", {"charge_category": BOTH}),
        ("served by an APP", {"app_service_yn": "N"}),
    ],
)
def test_appointment_row_values(rows_of, case, expected):
    [row], _ = rows_of(case)
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("no show", {"charge_category": BOTH, "encounter_count": 0}),
        (
            "no visit",
            {
                "appointment_time_key": 0,
                "appointment_status": None,
                "total_amount": 810,
            },
        ),
        ("biller without type", {"billing_provider": None, "provider_search": None}),
        ("served by an APP", {"app_service_yn": "Y"}),
        ("hospital work elsewhere", {"charge_category": PB_ONLY, "hb_amount": None}),
        (
            "third system only",
            {"pb_count": None, "total_amount": 0, "charge_category": NEITHER},
        ),
        (
            "fully reversed",
            {"pb_count": 2, "pb_codes": None, "charge_category": PB_ONLY},
        ),
        ("tied accounts", {"pb_account_id": "A11", "pb_codes": "A, B"}),
    ],
)
def test_charge_row_values(rows_of, case, expected):
    _, [row] = rows_of(case)
    assert {name: row[name] for name in expected} == expected


def test_group_with_null_key_has_totals_but_no_account_or_codes(spark, cases):
    [row] = (
        charge_summary(spark, cases)
        .filter("service_provider_durable_key IS NULL")
        .collect()
    )
    assert (row.pb_amount, row.pb_account_key, row.pb_codes) == (260, None, None)


def test_report_is_empty_when_start_date_is_not_in_date_dimension(spark, cases):
    assert report_rows(spark, cases, ReportScope(start=date(2000, 1, 1))).isEmpty()
