"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    read_table,
    tuples,
    write_table,
)
from wardledger.catalog import all_queries
from wardledger.cli import main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())
    assert all(description.endswith(".") for _, description in lines)


def test_run_applies_query_parameters_and_writes_output(spark, messy, tmp_path):
    main(["run", "largest_charges", messy, "--set", "top=3", "--output", str(tmp_path)])
    assert pq.read_table(tmp_path).num_rows == 3


@pytest.mark.parametrize(
    "options", [["--set", "depth=3"], ["--start", "2019-01-05"], ["--case-blind"]]
)
def test_run_rejects_options_unsupported_by_query(messy, options):
    with pytest.raises(SystemExit, match="largest_charges"):
        main(["run", "largest_charges", messy, *options])


def test_follow_ingests_all_available_feed_data(spark, messy, tmp_path):
    rows = read_table(messy, "billing_transactions")
    feed_folder = tmp_path / "feed"
    feed_folder.mkdir()
    write_table(feed_folder / "first.parquet", "billing_transactions", rows)
    main(["follow", "ledger-ingest", messy, str(tmp_path / "landed"), str(feed_folder)])
    ingested_table = pq.read_table(tmp_path / "landed" / "table")
    assert ingested_table.num_rows == len({row["transaction_key"] for row in rows})


def test_backfill_rejects_month_outside_date_dimension(spark, messy, tmp_path):
    with pytest.raises(ValueError, match="2030-02-01"):
        main(["backfill", messy, str(tmp_path), "--again", "10", "2030-02"])
