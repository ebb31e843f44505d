"""Test that approximate aggregates and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import fmean

import pytest

from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, run_sql, tuples, write_warehouse
from wardledger.analytics.estimates import (
    approx_charge_quantiles,
    approx_distinct_patients,
    approx_frequent_procedures,
)
from wardledger.audits.charge_entry import charge_audit_sample

CHARGES = "billing_transactions WHERE transaction_type = 'Charge'"
REPORTED_CHARGES = f"{CHARGES} AND billing_system IN ('Professional', 'Hospital')"


@pytest.fixture(params=["large_sample", "messy"])
def folder(request, monkeypatch) -> str:
    """Return each warehouse path, shrinking shards so sketches merge per input partition."""
    monkeypatch.setattr("wardledger.analytics.estimates.INPUT_BYTES_PER_SHARD", 2**20)
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_ten_percent_at_every_grain(spark, folder):
    exact_sql = f"""
        SELECT service_department_key, date_trunc('month', date_value)::DATE AS month, count(*),
               count(DISTINCT patient_durable_key) FILTER (patient_durable_key > 0),
               count(DISTINCT encounter_key) FILTER (encounter_key > 0)
        FROM dates, {CHARGES} AND date_key = service_date_key AND service_department_key NOT NULL
        GROUP BY CUBE (service_department_key, month)"""
    expected = {row[:2]: row[2:] for row in tuples(run_sql(folder, exact_sql))}
    rows = tuples(approx_distinct_patients(spark, folder))
    assert Counter(row[1:3] for row in rows) == Counter(list(expected))
    for grain, department, month, count, *estimates in rows:
        grouped_by = {"department": department is not None, "month": month is not None}
        assert grain == (
            "_".join(name for name in grouped_by if grouped_by[name]) or "total"
        )
        exact_count, *exact_distinct_counts = expected[department, month]
        assert count == exact_count
        for estimate, exact in zip(estimates, exact_distinct_counts):
            assert abs(estimate - exact) <= (max(3, exact / 10) if exact else 0)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    exact_sql = f"""
        SELECT service_department_key, billing_system, list(amount ORDER BY amount)
        FROM {REPORTED_CHARGES} AND amount > 0 GROUP BY 1, 2"""
    amounts_by_group = {row[:2]: row[2] for row in tuples(run_sql(folder, exact_sql))}
    rows = tuples(approx_charge_quantiles(spark, folder))
    assert len(rows) == len(amounts_by_group)
    for department, system, count, *estimates in rows:
        amounts = amounts_by_group[department, system]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            margin = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - margin <= quantile * count <= max_rank + margin
            )


def test_approx_frequent_procedures_finds_all_heavy_hitters_within_error_bound(
    spark, folder
):
    exact_sql = f"""
        SELECT billing_system, billing_provider_durable_key, procedure_code, count(*),
               sum(count(*)) OVER (PARTITION BY billing_system)::BIGINT
        FROM {REPORTED_CHARGES}
         AND billing_provider_durable_key NOT NULL AND procedure_code NOT NULL
        GROUP BY 1, 2, 3"""
    exact = {row[:3]: row[3:] for row in tuples(run_sql(folder, exact_sql))}
    approx = {
        row[:3]: row[3:] for row in tuples(approx_frequent_procedures(spark, folder))
    }
    assert {
        pair for pair, (count, total) in exact.items() if count >= 0.002 * total
    } <= set(approx)
    for pair, (system_row_count, estimate) in approx.items():
        count, total = exact[pair]
        assert system_row_count == total and count >= 0.001 * total
        assert abs(estimate - count) <= 0.0005 * total


def test_audit_sample_has_expected_size_and_no_key_or_amount_bias(spark, folder):
    population_sql = f"""
        SELECT DISTINCT transaction_key, billing_provider_durable_key, encounter_key,
                        procedure_code, amount
        FROM {CHARGES} AND amount > 0 AND billing_provider_durable_key > 0"""
    population = defaultdict(list)
    for row in tuples(run_sql(folder, population_sql)):
        population[row[1]].append(row)
    sample = tuples(charge_audit_sample(spark, folder))
    sample_sizes = {
        provider: min(10, len(rows)) for provider, rows in population.items()
    }
    assert (
        Counter(row[1] for row in set(sample))
        == Counter(row[1] for row in sample)
        == sample_sizes
    )
    for _, provider, *_, count, weight in sample:
        assert (
            count == len(population[provider])
            and weight == count / sample_sizes[provider]
        )
    for sort_key in (lambda row: row[0], lambda row: (row[4], row[0])):
        percentiles = {
            row: (rank + 0.5) / len(rows)
            for rows in population.values()
            for rank, row in enumerate(sorted(rows, key=sort_key))
        }
        assert abs(fmean(percentiles[row[:5]] for row in sample) - 0.5) <= 1.5 / sqrt(
            len(sample)
        )


def test_audit_sample_depends_on_seed_not_row_order(spark, messy, tmp_path):
    reversed_tables = {
        "billing_transactions": generate_messy_tables()["billing_transactions"][::-1]
    }
    sample = tuples(charge_audit_sample(spark, messy))
    reversed_folder = write_warehouse(tmp_path, reversed_tables)
    assert_same_rows(tuples(charge_audit_sample(spark, reversed_folder)), sample)
    assert set(tuples(charge_audit_sample(spark, messy, seed=1))) != set(sample)
