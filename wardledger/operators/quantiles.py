"""Exact quantiles from histograms, so no task has to hold a group's values in memory."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from wardledger.operators.skew import NO_SKEW, Keys, SkewHint, as_key_list
from wardledger.operators.windows import group_sum, with_window_measures, running_sum


def histogram_quantiles(
    histogram: DataFrame,
    keys: Keys,
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, Fraction],
    *aggs: Column,
    skew: SkewHint = NO_SKEW,
) -> DataFrame:
    """Compute ``aggs`` per group, then the value at rank ``ceil(p * n)`` for each probability.

    ``histogram`` has one row per group and value. Pass a ``skew`` profile unless the values have
    inherently low cardinality, such as day counts. Null values contribute only to ``aggs``.
    """
    valid_weight = when(isnotnull(value_col), col(weight_col))
    measures = {"_through": running_sum(valid_weight), "_all": group_sum(valid_weight)}
    cumulative = with_window_measures(histogram, keys, [col(value_col)], measures, skew)
    quantiles = []
    for name, probability in probabilities.items():
        reaches_rank = (
            f"_through * {probability.denominator} >= _all * {probability.numerator}"
        )
        quantiles.append(
            expr(f"min({value_col}) FILTER (WHERE {reaches_rank})").alias(name)
        )
    return cumulative.groupBy(as_key_list(keys)).agg(*aggs, *quantiles)
