"""Tests for a single label propagation step of community detection."""

import random

from pyspark.sql.functions import col, count

from tests.support import LARGE_SCALE_CONF, create_df, get_planned_shuffles, tuples
from wardledger.operators.graphs import _propose_label_moves
from wardledger.operators.skew import SkewProfile
from wardledger.session import session_settings
from wardledger.sources.folders import stage


def run_label_propagation_step(spark):
    rng = random.Random(0)
    members_by_token = [
        range(90),
        *({0, *rng.sample(range(1, 90), 3)} for _ in range(120)),
    ]
    rows = [
        (member, token, len(members))
        for token, members in enumerate(members_by_token)
        for member in members
    ]
    edges_df = create_df(spark, "member long, token long, holders long", rows)
    labels_df = edges_df.groupBy("member").agg(count("*").alias("degree"))
    labels_df = stage(labels_df.withColumn("label", col("member") % 7), "labels")
    return _propose_label_moves(
        edges_df, labels_df, len(rows), SkewProfile(edges_df, "member", "token"), 0
    )


def test_step_shuffles_once_by_token_and_once_by_member(spark):
    shuffle_keys = [
        partitioning.partition("(")[2].partition(",")[0]
        for _, partitioning in get_planned_shuffles(run_label_propagation_step(spark))
    ]
    assert shuffle_keys == ["label", "token", "member"]


def test_skew_handling_produces_same_labels(spark):
    expected = sorted(tuples(run_label_propagation_step(spark)))
    with session_settings(spark, LARGE_SCALE_CONF):
        assert sorted(tuples(run_label_propagation_step(spark))) == expected
