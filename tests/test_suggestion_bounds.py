"""Tests that suggestions look up only the peer group counts not determined by typical codes."""

from tests.support import ledger_rows, write_warehouse
from wardledger.models import suggestions
from wardledger.operators.joins import lookup


def test_group_with_only_typical_codes_needs_no_extra_lookup(
    spark, tmp_path, monkeypatch
):
    charges = [
        (key, code, 5)
        for key, codes in enumerate(["AB", "AB", "A"], 1)
        for code in codes
    ]
    tables = {
        "billing_transactions": ledger_rows(
            "encounter_key procedure_code amount", *charges
        ),
        "encounters": [
            {"encounter_key": key, "department_key": 1} for key in (1, 2, 3)
        ],
    }
    lookup_row_counts = []

    def counting_lookup(fact_df, lookup_df, on, **options):
        if on == ["group", "code"]:
            lookup_row_counts.append(fact_df.count())
        return lookup(fact_df, lookup_df, on, **options)

    monkeypatch.setattr(suggestions, "lookup", counting_lookup)
    result_df = suggestions.missing_procedure_suggestions(
        spark, write_warehouse(tmp_path, tables)
    )
    [row] = result_df.collect()
    assert (row.encounter_key, row.suggested_code, row.similar_encounters) == (
        3,
        "B",
        2,
    )
    assert lookup_row_counts == [0]
