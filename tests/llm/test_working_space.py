"""Tests that corpus operators clean up intermediate scratch data after computing what to drop."""

import pytest

from tests.support import create_df, tuples
from wardledger.llm.line_templates import drop_recurring_lines
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.tasks import ship_package
from wardledger.sources import folders
from wardledger.sources.folders import create_scratch_folder, scratch_scope


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a function that lists the purpose label of each remaining scratch folder."""
    ship_package(spark)
    monkeypatch.setattr(folders, "shared_folder", lambda spark: str(tmp_path))
    return lambda: ["-".join(path.name.split("-")[1:-1]) for path in tmp_path.iterdir()]


def test_drop_recurring_lines_retains_only_line_cuts_folder(spark, stored):
    documents_df = create_df(
        spark, "doc_id long, text string", [(1, "menu\none"), (2, "menu\ntwo")]
    )
    assert sorted(tuples(drop_recurring_lines(documents_df))) == [
        (1, "menu\none"),
        (2, "two"),
    ]
    assert stored() == ["line-cuts"]


def test_drop_near_duplicates_retains_only_dropped_ids_folder(spark, stored):
    documents_df = create_df(
        spark, "doc_id long, text string", [(1, "a b"), (2, "A b"), (3, "c")]
    )
    assert sorted(tuples(drop_near_duplicates(documents_df))) == [(1, "a b"), (3, "c")]
    assert stored() == ["near-dropped"]


def test_unscoped_folder_survives_scope_cleanup(spark, stored):
    with scratch_scope(spark):
        create_scratch_folder(spark, "passing")
        create_scratch_folder(spark, "lasting", scoped=False)
    assert stored() == ["lasting"]
