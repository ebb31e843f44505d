"""Tests for warehouse reads and for the folders, files and tables that jobs write."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.messy import EDGE_CASE_TEXTS, MISSING_DAY, to_date_key
from tests.support import assert_matches_sql, assert_same_rows, create_df, tuples
from wardledger.plans.dimensions import places_of_service, service_departments
from wardledger.sources import batch_tables
from wardledger.sources.batch_tables import AppendTable, GroupedTable, KeyedTable
from wardledger.sources.calendar import DateKeyRange, get_date_key_range
from wardledger.sources.folders import (
    RollingCheckpoint,
    exists,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    stage,
)
from wardledger.sources.key_ranges import MAX_RANGES, KeyRanges
from wardledger.sources.schemas import LONG, TEXT, schema_of
from wardledger.sources.sinks import read_text, write_text
from wardledger.sources.warehouse import MissingColumnError, Warehouse, open_warehouse

KEY_VALUE_SCHEMA = schema_of(key=LONG, value=TEXT)


def test_missing_column_raises_with_column_name(spark, messy):
    places_df = open_warehouse(spark, messy)["places"].drop("place_type")
    with pytest.raises(MissingColumnError, match="places lacks the columns place_type"):
        places_of_service(spark, Warehouse.from_frames(spark, {"places": places_df}))


def test_casts_to_declared_types_and_ignores_extra_columns(spark, messy):
    departments_df = open_warehouse(spark, messy)["departments"].withColumns(
        {"DEPARTMENT_ID": col("department_key") + 100, "note": lit("unused")}
    )
    warehouse = Warehouse.from_frames(spark, {"departments": departments_df})
    row = service_departments(spark, warehouse).filter("department_key = 1").first()
    assert row.department_id == "101" and "note" not in warehouse["departments"].columns


def test_reads_tables_from_catalog(spark, messy):
    open_warehouse(spark, messy)["places"].createOrReplaceGlobalTempView("places")
    result_df = places_of_service(spark, Warehouse.from_catalog(spark, "global_temp"))
    assert_matches_sql(result_df, messy, "places_of_service")


def test_date_keys_are_looked_up(spark, messy):
    dates_df = open_warehouse(spark, messy)["dates"]
    new_year = date(2019, 1, 1)
    assert get_date_key_range(dates_df, new_year, new_year) == DateKeyRange(
        to_date_key(new_year), to_date_key(new_year)
    )
    assert dates_df.filter(
        get_date_key_range(dates_df, new_year, MISSING_DAY).contains("date_key")
    ).isEmpty()


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_local_session_reuses_one_temporary_folder():
    session = make_fake_session("local[2]", {})
    assert Path(shared_folder(session)).is_dir() and shared_folder(
        session
    ) == shared_folder(session)


def test_staged_data_is_read_from_shared_folder(spark):
    staged_df = stage(spark.range(5), "test")
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )
    assert staged_df.count() == 5


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "﻿",
        "007",
    ]
    rows = [(first, Decimal("-0.10"), second) for first in texts for second in texts]
    input_df = create_df(
        spark, "first string, amount decimal(38,2), second string", rows
    )
    write_text(input_df, str(tmp_path))
    assert_same_rows(tuples(read_text(spark, str(tmp_path), input_df.schema)), rows)


# Synthetic, deliberately malformed CSV files.
@pytest.mark.parametrize(
    "content",
    ["key,value\none,a\n", "key,value\n1\n", "key,value\n1,a,b\n", "value,key\n1,2\n"],
)
def test_malformed_csv_raises(spark, tmp_path, content):
    (tmp_path / "part-0.csv").write_text(content)
    with pytest.raises(Exception, match="(?i)malformed|header does not conform"):
        read_text(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_keyed_table_supports_upserts_deletes_and_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert tuples(table.read()) == []
    table.merge(
        0, create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
    )
    changes_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(2, "gone"), (None, "d"), (3, None)]
    )
    table.merge(1, changes_df, delete=col("value") == "gone")
    table.merge(1, create_df(spark, KEY_VALUE_SCHEMA, [(9, "the same batch again")]))
    assert_same_rows(tuples(table.read()), [(1, "a"), (None, "d"), (3, None)])
    assert_same_rows(tuples(table.read(through=0)), [(1, "a"), (2, "b"), (None, "c")])


@pytest.mark.parametrize("compacted", [False, True])
def test_changes_since_compares_against_snapshot_after_batch(
    spark, tmp_path, compacted
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    is_deleted = col("value") == "gone"
    batches = [
        [(1, None), (2, "b"), (3, "c"), (4, "gone"), (None, "e")],
        [(1, "for a while"), (2, "gone"), (4, "back"), (5, "f"), (None, None)],
        [(1, None)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(
            batch_id, create_df(spark, KEY_VALUE_SCHEMA, rows), delete=is_deleted
        )
    if compacted:
        table.compact()
    states = dict(tuples(table.changes_since(0, "state").drop("value")))
    assert states == {1: "same", 3: "same", 4: "new", 5: "new", None: "changed"}


def test_tombstone_survives_compaction_and_supersedes_older_version(spark, tmp_path):
    schema = schema_of(key=LONG, version=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], version="version")
    table.merge(0, create_df(spark, schema, [(1, None), (2, None)]))
    table.merge(1, create_df(spark, schema, [(1, 7)]), delete=lit(True))
    table.compact()
    table.merge(2, create_df(spark, schema, [(1, 6), (2, 5)]))
    assert tuples(table.read()) == [(2, 5)]


def test_compacts_only_recent_parts_and_removes_superseded_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(batch_tables, "TOP_LEVEL", 2)
    AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        1, create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    )
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")

    def append_batches(batch_ids: range) -> set[str]:
        for batch_id in batch_ids:
            table.append(
                table.next_batch(),
                create_df(spark, KEY_VALUE_SCHEMA, [(batch_id, "a")]),
            )
        return set(table.read().inputFiles())

    oldest_files = {file for file in append_batches(range(2, 6)) if "level-2" in file}
    live_files = append_batches(range(6, 14))
    assert (
        oldest_files
        and oldest_files < live_files
        and len({Path(file).parent for file in live_files}) == 4
    )
    assert_same_rows(
        tuples(table.read()), [(batch_id, "a") for batch_id in range(1, 14)]
    )
    assert table.has_batch(2) and table.read(through=12).count() == 12
    with pytest.raises(ValueError, match="merged away"):
        table.read(through=2)
    # Of the superseded parts, only the last compaction's inputs and another run's part remain.
    superseded_ids = [
        int(Path(folder).name.split("-")[1]) for folder in table.superseded_folders()
    ]
    assert superseded_ids == [1, 10, 11, 12, 12] and len(
        list(tmp_path.iterdir())
    ) == 4 + len(superseded_ids)


def test_lookup_with_late_key_skips_intermediate_parts(spark, at_scale, tmp_path):
    table = AppendTable(spark, str(tmp_path / "100% ü"), KEY_VALUE_SCHEMA, "key")
    for batch_id in range(4):
        table.append(
            batch_id,
            create_df(
                spark, KEY_VALUE_SCHEMA, [(100 * batch_id + n, "a") for n in range(100)]
            ),
        )
    keys_df = create_df(spark, "key long", [(7,), (398,), (399,), (400,), (None,)])
    assert table.matching(keys_df).count() == 3
    for file in tmp_path.glob("*/batch-*[12]/*.parquet"):
        # Corrupt the file so that the test fails if it is read.
        file.write_text("not Parquet")
    assert sorted(tuples(table.matching(keys_df))) == [(7, "a"), (398, "a"), (399, "a")]


@pytest.mark.parametrize(
    "keys", [[], [-(2**63), 0, 2**63 - 1], [n**3 for n in range(-300, 300)]]
)
def test_key_ranges_cover_all_keys_within_max_ranges(spark, keys):
    keys_df = create_df(spark, "key long", [(key,) for key in [*keys, None]])
    key_ranges = KeyRanges.covering(keys_df, "key")
    assert len(key_ranges.ranges) <= MAX_RANGES
    assert keys_df.filter(key_ranges.contains("key")).count() == len(keys)


def test_grouped_table_replaces_and_deletes_whole_groups(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    batches = [([1, 2, 3], initial_rows), ([1], [(1, "e")] * 2), ([2], [])]
    for batch_id, (keys, rows) in enumerate(batches):
        table.replace(
            batch_id,
            create_df(spark, "key long", zip(keys)),
            create_df(spark, KEY_VALUE_SCHEMA, rows),
        )
    for _ in range(2):
        assert_same_rows(tuples(table.read()), [(1, "e"), (1, "e"), (3, "d")])
        table.compact()


def test_rolling_checkpoint_deletes_previous_state_only_after_next_is_written(spark):
    checkpoint = RollingCheckpoint(spark, "doubling")
    first_df = checkpoint.advance(spark.range(3))
    first_files = first_df.inputFiles()
    with pytest.raises(Exception, match="simulated stop"):
        checkpoint.advance(
            first_df.selectExpr("CAST(raise_error('simulated stop') AS BIGINT) AS id")
        )
    second_df = checkpoint.advance(first_df.selectExpr("2 * id AS id"))
    assert sorted(row.id for row in second_df.collect()) == [0, 2, 4]
    assert first_files and not any(exists(spark, file) for file in first_files)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_folder = create_scratch_folder(spark, "before")
    with scratch_scope(spark):
        inner_folder = create_scratch_folder(spark, "within")
    assert exists(spark, outer_folder) and not exists(spark, inner_folder)


def test_rejects_out_of_order_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(5, create_df(spark, KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="batch 4"):
        table.append(4, create_df(spark, KEY_VALUE_SCHEMA, []))
