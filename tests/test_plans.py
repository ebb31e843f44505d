"""Tests for the physical plan properties that let queries scale."""

import re
import time
from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.messy import to_date_key
from wardledger.analytics.accounts import (
    account_billing_summary,
    account_running_balance,
)
from wardledger.audits.charge_entry import charge_audit_sample
from wardledger.extracts.totals import largest_charges
from wardledger.operators import sizing, skew
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.skew import SkewProfile
from wardledger.plans import report
from wardledger.plans.charges import GROUP_KEYS, charge_summary, summarise_charges
from wardledger.plans.report import report_rows
from wardledger.rules import Rules
from wardledger.session import session_settings
from wardledger.sources.folders import stage


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan lines with AQE disabled."""

    def get_plan_lines(df) -> list[str]:
        explain_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with session_settings(spark, explain_conf):
            df.select("*").explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out).splitlines()

    return get_plan_lines


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Return a function that captures a report's staged plans, followed by its final plan."""

    def get_plan_lines(build_report) -> list[str]:
        staged_lines = []

        def recording_stage(df, purpose):
            staged_lines.extend(plan_of(df))
            return stage(df, purpose)

        monkeypatch.setattr(report, "stage", recording_stage)
        final_lines = plan_of(build_report())
        return staged_lines + final_lines

    return get_plan_lines


def matching(lines: list[str], pattern: str) -> list[str]:
    return [line for line in lines if re.search(pattern, line)]


def test_date_filter_is_pushed_down_to_every_ledger_scan(spark, messy, plan_of):
    scans = matching(
        plan_of(report_rows(spark, messy)), "FileScan.*billing_transactions"
    )
    assert scans
    for scan in scans:
        assert (
            f"GreaterThanOrEqual(service_date_key,{to_date_key(date(2019, 1, 1))})"
            in scan
        )
        assert "EqualTo(transaction_type,Charge)" in scan and "posted_at" not in scan


def test_large_report_does_not_broadcast_unbounded_tables(
    spark, messy, at_scale, all_plans_of
):
    plan = all_plans_of(lambda: report_rows(spark, messy))
    assert not matching(plan, "Cartesian|NestedLoop|Python|SinglePartition")
    assert not matching(plan, r"BroadcastHashJoin \[\w*(durable|account|encounter)_key")
    # The per-encounter window and the contacts join share one shuffle per side.
    assert (
        len(matching(plan, r"- Exchange hashpartitioning\(encounter_key, _slice")) == 2
    )


def test_large_report_scans_ledger_once(spark, messy, at_scale, all_plans_of):
    plans = all_plans_of(lambda: report_rows(spark, messy))
    assert len(matching(plans, "FileScan.*billing_transactions")) == 1
    assert len(matching(plans, r"FileScan parquet \[.*time_key.*visits")) == 1


@pytest.mark.parametrize(
    "query", [report.visit_charge_rows, report.non_visit_charge_rows]
)
def test_charge_rows_are_filtered_before_aggregation(
    spark, messy, at_scale, all_plans_of, query
):
    plans = "\n".join(all_plans_of(lambda: query(spark, messy)))
    steps = re.findall(
        r"collect_list|Join \[encounter_key.*LeftSemi|billing_transactions", plans
    )
    assert steps[0] == "collect_list" and steps[-2].endswith("LeftSemi")


def test_summary_preaggregates_before_shuffle_and_collects_codes_once(
    spark, messy, plan_of
):
    plan = plan_of(charge_summary(spark, messy))
    steps = re.findall(r"- Exchange|Sort \[|\[partial_sum", "\n".join(plan))
    assert steps == ["Sort [", "- Exchange", "- Exchange", "[partial_sum"]
    assert not matching(plan, "Window.*collect_list")


def test_large_charge_group_is_summarised_in_linear_time(spark):
    detail_df = spark.range(200_000).selectExpr(
        *(f"1L AS {key}" for key in GROUP_KEYS),
        "'Hospital' AS billing_system",
        "id % 1000 AS account_key",
        "string(id) AS procedure_code",
        "CAST(id AS DECIMAL(38, 2)) AS amount",
        "1L AS quantity",
        "1L AS charge_count",
    )
    start_time = time.monotonic()
    [row] = summarise_charges(detail_df, Rules()).collect()
    assert time.monotonic() - start_time < 60
    assert (row.hb_account_key, row.hb_count) == (999, 200_000)
    assert row.hb_codes == ", ".join(map(str, reversed(range(200_000))))


def test_largest_charges_applies_limit_before_shuffle(spark, messy, plan_of):
    plan = "\n".join(plan_of(largest_charges(spark, messy)))
    assert re.findall("- Exchange|100, Partial", plan)[-1] == "100, Partial"


def test_running_balance_uses_one_shuffle_and_one_sort(spark, messy, plan_of):
    plan = plan_of(account_running_balance(spark, messy))
    assert len(matching(plan, "- Exchange")) == len(matching(plan, r"Sort \[")) == 1


def test_account_billing_summary_scans_ledger_once(spark, messy, plan_of):
    plan = plan_of(account_billing_summary(spark, messy))
    assert len(matching(plan, "FileScan.*billing_transactions")) == 1
    assert len(matching(plan, "- Exchange")) == 3


def test_audit_sample_applies_limit_before_shuffle_by_provider(spark, messy, plan_of):
    assert matching(
        plan_of(charge_audit_sample(spark, messy)), "WindowGroupLimit.*Partial"
    )


def test_duplicates_are_dropped_before_shuffle(spark, plan_of):
    duplicates_df = spark.range(100).selectExpr("id % 2 AS key", "'text' AS value")
    assert matching(
        plan_of(deduplicate(duplicates_df, "key")), "WindowGroupLimit.*Partial"
    )


def test_dimension_above_size_threshold_is_not_broadcast(
    spark, at_scale, plan_of, monkeypatch
):
    fact_df = spark.range(10_000)
    dim_df = spark.range(1_000)
    assert matching(
        plan_of(fact_df.join(sizing.broadcast_if_small(dim_df), "id")), "Broadcast"
    )
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 100)
    assert not matching(
        plan_of(fact_df.join(sizing.broadcast_if_small(dim_df), "id")), "Broadcast"
    )


def test_skew_profile_samples_files_of_large_table(
    spark, at_scale, tmp_path, monkeypatch
):
    keys_df = spark.range(0, 4_000, 1, 40).select(expr("if(id % 3 = 0, 1, -id) AS key"))
    keys_df.write.mode("overwrite").parquet(str(tmp_path))
    table_df = spark.read.parquet(str(tmp_path))
    monkeypatch.setattr(
        skew, "SAMPLED_INPUT_BYTES", sizing.largest_input_bytes(table_df) // 2
    )
    files_df = table_df.select("_metadata.file_name", "_metadata.file_path").distinct()
    for name, _ in files_df.filter("pmod(xxhash64(file_path), 2) = 1").collect():
        # Corrupt the file so that the test fails if it is read.
        (tmp_path / name).write_text("not Parquet")
    assert len(SkewProfile(table_df, "key").hot("key").slices) == 1
