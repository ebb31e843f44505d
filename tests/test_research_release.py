"""Tests that the research release is reproducible with the secret and leaks nothing without it."""

import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, run_sql, tuples
from wardledger.crosscheck import build_statement
from wardledger.functions.text import hmac_sha256
from wardledger.jobs.research_release import encounter_research_release

# Dummy secret, for tests only.
SECRET = "a made-up sécret"


def token(secret: str, text: str) -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def test_tokens_match_standard_hmac_for_any_secret_length(spark):
    secrets = ["", SECRET, "x" * 64, "x" * 65]
    tokens_df = spark.range(1).select(
        [hmac_sha256(secret, lit("größe")) for secret in secrets]
    )
    assert list(tokens_df.first()) == [token(secret, "größe") for secret in secrets]


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_release_matches_reference_sql(spark, at_scale, request, warehouse, tmp_path):
    folder = request.getfixturevalue(warehouse)
    plaintext_rows = tuples(
        run_sql(folder, build_statement("research_release_in_clear"))
    )
    expected = [
        (token(SECRET, a), token(SECRET, b), *rest) for a, b, *rest in plaintext_rows
    ]
    release_df = encounter_research_release(spark, folder, str(tmp_path), SECRET)
    assert_same_rows(tuples(release_df), expected)
    for file in tmp_path.glob("*.parquet"):
        written_table = pq.read_table(file)
        assert written_table.column_names == release_df.columns
        assert written_table == written_table.sort_by("encounter_token")
    assert not any(SECRET.encode() in file.read_bytes() for file in tmp_path.iterdir())


def test_warns_when_release_is_saved_with_demo_secret(spark, empty, tmp_path):
    with pytest.warns(UserWarning, match="demonstration secret"):
        encounter_research_release(spark, empty, str(tmp_path))
