"""Tests for invariants of the report and its variants."""

import random
import re
from datetime import date
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tests.messy import generate_messy_tables
from tests.support import run_sql, tuples, write_warehouse
from wardledger.audits.report_gaps import (
    multiplied_charge_groups,
    report_ledger_reconciliation,
)
from wardledger.audits.restatement import report_restatement
from wardledger.crosscheck import build_statement
from wardledger.jobs.publish import report_capped_preview
from wardledger.plans.report import report_case_blind, report_rows

ROW_SETS = [
    "visit_appointment_rows",
    "visit_charge_rows",
    "non_visit_appointment_rows",
    "non_visit_charge_rows",
]


@pytest.fixture(scope="module")
def messy_report(messy) -> list[tuple]:
    return tuples(run_sql(messy, build_statement("report_rows")))


def test_reported_ledger_amounts_match_report_total_without_join_fanout(
    spark, tmp_path
):
    tables = generate_messy_tables(seed=2)
    tables["departments"] = [
        row for row in tables["departments"] if row["department_key"] != 0
    ]
    for name, key in [("patients", "durable_key"), ("providers", "durable_key")]:
        tables[name] = list({row[key]: row for row in reversed(tables[name])}.values())
    tables["visits"] = list(
        {row["encounter_key"]: row for row in tables["visits"]}.values()
    )
    folder = write_warehouse(tmp_path, tables)
    reported_df = report_ledger_reconciliation(spark, folder).filter(
        "outcome = 'reported'"
    )
    report_total = report_rows(spark, folder).agg(F.sum("total_amount")).first()[0]
    assert reported_df.agg(F.sum("amount")).first()[0] == report_total > Decimal(0)


def build_case_insensitive_statement() -> str:
    """Build the report SQL so that string literal comparisons ignore case and trailing spaces."""

    def normalise(expression: str) -> str:
        return f"translate(rtrim({expression}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"

    ledger_sql = (
        f"SELECT * REPLACE ({normalise('billing_system')} AS billing_system, "
        f"{normalise('procedure_code')} AS procedure_code) "
        "FROM billing_transactions WHERE transaction_type = 'Charge'"
    )
    sql = build_statement("report_rows", {"ledger_charges": ledger_sql})
    sql = sql.replace(
        "status = known_status", f"{normalise('status')} = upper(known_status)"
    )
    predicate_pattern = r"(\w+) (=|IN|NOT IN) ('[^']*'|\((?:\s*'[^']*',?)+\))"
    return re.sub(
        predicate_pattern, lambda m: f"{normalise(m[1])} {m[2]} {m[3].upper()}", sql
    )
