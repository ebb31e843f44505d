"""Test that the models beat naive baselines on held-out weeks without target leakage."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.messy import make_date_rows, to_date_key, generate_messy_tables
from tests.support import assert_same_rows, run_sql, tuples, write_warehouse
from wardledger.models.collections import collections_forecast
from wardledger.models.encounter_charges import (
    encounter_amount_model,
    hospital_charge_model,
)
from wardledger.models.learning import ConvergenceWarning
from wardledger.models.no_shows import no_show_model
from wardledger.models.peer_groups import provider_billing_clusters
from wardledger.models.volumes import department_volume_forecast
from wardledger.sources.warehouse import open_warehouse

CUTOFF = date(2019, 3, 1)
SHARE_COLUMNS = ["hospital_share", "away_share", "supervised_share"]

ENCOUNTER_OUTCOMES_SQL = """
    SELECT encounter_key, date_value, e.department_key,
           (count(*) FILTER (billing_system = 'Hospital' AND amount <> 0) > 0)::INTEGER AS has_hb,
           coalesce(sum(amount) FILTER (billing_system IN ('Professional', 'Hospital')), 0) AS total
    FROM encounters e JOIN dates USING (date_key)
    LEFT JOIN (SELECT DISTINCT * FROM billing_transactions WHERE transaction_type = 'Charge')
        USING (encounter_key)
    WHERE encounter_key > 0 AND row_count = 1 GROUP BY 1, 2, 3"""
GROUND_TRUTH_SQL = {
    no_show_model: f"""
        SELECT DISTINCT visit_key, (status = 'No Show')::INTEGER
        FROM visits JOIN dates USING (date_key) JOIN appointment_profiles USING (profile_key)
        WHERE row_count = 1 AND status IN ('No Show', 'Completed', 'Arrived')
          AND date_value >= '{CUTOFF}'""",
    hospital_charge_model: f"""
        SELECT encounter_key, has_hb FROM ({ENCOUNTER_OUTCOMES_SQL}) WHERE date_value >= '{CUTOFF}'""",
    encounter_amount_model: f"""
        SELECT encounter_key, total FROM ({ENCOUNTER_OUTCOMES_SQL}) WHERE date_value >= '{CUTOFF}'""",
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    """Write a copy of the messy warehouse with altered outcomes on and after the cutoff."""
    tables = generate_messy_tables()
    holdout_keys = {
        row["encounter_key"]
        for row in tables["encounters"]
        if (row["date_key"] or 0) >= to_date_key(CUTOFF)
    }
    profile_key_map = {1: 3, 2: 3, 3: 1}
    tables["visits"] = [
        (
            {
                **row,
                "profile_key": profile_key_map.get(row["profile_key"]),
                "closed": None,
                "complete": 0,
            }
            if (row["date_key"] or 0) >= to_date_key(CUTOFF)
            else row
        )
        for row in tables["visits"]
    ]
    for row in tables["billing_transactions"]:
        if row["encounter_key"] in holdout_keys:
            row.update(billing_system="Professional", amount=Decimal(77))
    return write_warehouse(tmp_path_factory.mktemp("other-future"), tables)


@pytest.mark.parametrize(
    ("model", "least"), [(no_show_model, 0.7), (hospital_charge_model, 0.85)]
)
def test_classifiers_exceed_minimum_auc_and_are_calibrated(
    spark, large_sample, model, least
):
    scored = model(spark, large_sample).toDF("key", "label", "score").toPandas()
    assert area_under_curve(scored.label, scored.score) > least
    assert abs(scored.score.mean() - scored.label.mean()) < 0.02


@pytest.mark.parametrize("model", GROUND_TRUTH_SQL)
def test_all_holdout_rows_are_scored_without_target_leakage(
    spark, messy, other_future, model
):
    rows, altered_rows = (
        sorted(tuples(model(spark, folder))) for folder in (messy, other_future)
    )
    assert_same_rows(
        [row[:2] for row in rows], tuples(run_sql(messy, GROUND_TRUTH_SQL[model]))
    )
    assert all(
        0 <= row[2] < (np.inf if model is encounter_amount_model else 1) for row in rows
    )
    assert [row[1] for row in rows] != [row[1] for row in altered_rows]
    assert [row[2] for row in rows] == pytest.approx([row[2] for row in altered_rows])


def test_amount_model_beats_median_baseline(spark, sample):
    predicted = encounter_amount_model(spark, sample).toPandas()
    training_sql = f"({ENCOUNTER_OUTCOMES_SQL}) WHERE date_value < '{CUTOFF}'"
    [(median,)] = tuples(
        run_sql(sample, f"SELECT median(total::DOUBLE) FROM {training_sql}")
    )
    totals = predicted.total_amount.astype(float)
    assert (totals - predicted.predicted_amount).abs().sum() < 0.8 * (
        totals - median
    ).abs().sum()


@pytest.mark.parametrize("warehouse", ["sample", "large_sample"])
def test_volume_forecast_beats_department_mean_baseline(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    encounters = run_sql(
        folder, f"FROM ({ENCOUNTER_OUTCOMES_SQL}) WHERE department_key > 0"
    ).to_pandas()
    history = encounters[encounters.date_value < CUTOFF]
    daily_means = (
        history.department_key.value_counts() / (CUTOFF - history.date_value.min()).days
    )
    daily_counts = encounters.groupby(["department_key", "date_value"]).size()

    rows = department_volume_forecast(spark, folder).toPandas()
    forecast_keys = list(zip(rows.department_key, rows.forecast_date))
    horizon = [CUTOFF + timedelta(n) for n in range(28)]
    assert sorted(forecast_keys) == sorted(
        (key, day) for key in daily_means.index for day in horizon
    )
    assert list(rows.actual_count) == [
        daily_counts.get(key, 0) for key in forecast_keys
    ]
    baseline_error = (
        (rows.actual_count - rows.department_key.map(daily_means)).abs().sum()
    )
    assert (rows.actual_count - rows.forecast).abs().sum() < 0.95 * baseline_error


def test_volume_forecast_captures_weekly_seasonality_and_ignores_holdout_data(
    spark, tmp_path
):
    mondays = [date(2019, 2, 25) - timedelta(weeks=n) for n in range(6)]
    visits = [
        (department, day) for day in mondays for department in (1, 1, 1, 2, None, -1)
    ]
    visits += [(1, CUTOFF)] * 50 + [(3, CUTOFF)]
    encounters = [
        {
            "encounter_key": n,
            "department_key": department,
            "date_key": to_date_key(day),
            "row_count": 1,
        }
        for n, (department, day) in enumerate(visits, 1)
    ]
    folder = write_warehouse(
        tmp_path, {"dates": make_date_rows(), "encounters": encounters}
    )
    expected = [
        (
            department,
            day,
            50 * ((department, day) == (1, CUTOFF)),
            monday_volume * (day.weekday() == 0),
        )
        for department, monday_volume in [(1, 3.0), (2, 1.0)]
        for day in (CUTOFF + timedelta(n) for n in range(28))
    ]
    assert_same_rows(tuples(department_volume_forecast(spark, folder)), expected)


def test_provider_clusters_are_compact_and_converged(spark, large_sample):
    rows = provider_billing_clusters(spark, large_sample).toPandas()
    centroids = rows.groupby("cluster_id")[SHARE_COLUMNS].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    points = rows[SHARE_COLUMNS].to_numpy()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.cluster_id).mean() > 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_billing_shares_deduplicate_transactions_and_treat_null_as_false(spark, messy):
    expected_sql = """
        SELECT service_provider_durable_key, count(*),
               count(*) FILTER (billing_system = 'Hospital') / count(*),
               count(*) FILTER (service_department_key <> department_key) / count(*),
               count(*) FILTER (billing_provider_durable_key <> service_provider_durable_key)
                   / count(*)
        FROM (SELECT DISTINCT * FROM billing_transactions)
        WHERE transaction_type = 'Charge' AND amount > 0 AND service_provider_durable_key > 0
        GROUP BY 1 HAVING count(*) >= 10"""
    rows = tuples(provider_billing_clusters(spark, messy))
    assert_same_rows([row[:-1] for row in rows], tuples(run_sql(messy, expected_sql)))
    assert {row[-1] for row in rows} <= {0, 1, 2, 3, 4}


@pytest.mark.parametrize("model", [no_show_model, provider_billing_clusters])
def test_solver_warns_when_not_converged(spark, sample, model):
    with pytest.warns(ConvergenceWarning):
        model(spark, sample, max_iterations=1)


def test_collections_forecast_uses_only_historical_data(spark, sample):
    outcomes_sql = """
        SELECT account_key, sum(amount) FILTER (posted_at < '2019-04-01') AS balance,
               -coalesce(sum(amount) FILTER (transaction_type = 'Payment'
                   AND posted_at >= '2019-04-01' AND posted_at < '2019-05-01'), 0)
        FROM (SELECT DISTINCT * FROM billing_transactions)
        WHERE account_key > 0 GROUP BY 1 HAVING balance > 0"""
    forecast_df = collections_forecast(spark, sample)
    assert_same_rows(
        tuples(forecast_df.drop("expected_amount")),
        tuples(run_sql(sample, outcomes_sql)),
    )
    rows = forecast_df.toPandas().astype(float)
    assert rows.expected_amount.sum() == pytest.approx(rows.paid_amount.sum(), rel=0.15)
    assert (
        area_under_curve(rows.paid_amount > 0, rows.expected_amount / rows.balance)
        > 0.84
    )

    warehouse = open_warehouse(spark, sample)
    history_df = warehouse["billing_transactions"].where("posted_at < '2019-04-01'")
    history_forecast_df = collections_forecast(
        spark, warehouse.with_tables(billing_transactions=history_df)
    )
    assert sorted(tuples(history_forecast_df.drop("paid_amount"))) == sorted(
        tuples(forecast_df.drop("paid_amount"))
    )
