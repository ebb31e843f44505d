"""Tests that ledger enrichment shuffles as little transaction data as possible."""

from tests.support import get_planned_shuffles
from wardledger.jobs import ledger


def test_transactions_are_shuffled_once_without_lookup_columns(
    spark, messy, at_scale, monkeypatch
):
    monkeypatch.setattr(ledger, "store", lambda df, folder: df)
    shuffles = get_planned_shuffles(ledger.ledger_enriched(spark, messy))
    [columns] = [columns for columns, _ in shuffles if "transaction_key" in columns]
    assert not {
        "patient_mrn",
        "account_id",
        "encounter_id",
        "service_provider_name",
    } & set(columns)
