"""Tests that a large backfill shuffles only narrow rows and avoids redundant shuffles."""

from pyspark.sql.readwriter import DataFrameWriter

from tests.support import get_planned_shuffles
from wardledger.jobs.backfill import report_monthly_backfill


def test_final_report_rows_are_written_without_shuffle(
    spark, messy, at_scale, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    shuffled_columns = []

    def capture_report_shuffles(writer, path):
        if path.endswith("/reports"):
            shuffled_columns.extend(
                set(columns) for columns, _ in get_planned_shuffles(writer._df)
            )
        else:
            original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_report_shuffles)
    report_monthly_backfill(spark, messy)
    assert not set.union(*shuffled_columns) & {
        "provider_search",
        "location",
        "charge_location",
    }
    assert sum("encounter_id" in columns for columns in shuffled_columns) == 1
    assert (
        sum({"pb_codes", "service_provider"} <= columns for columns in shuffled_columns)
        == 1
    )
