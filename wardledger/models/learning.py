"""Training and scoring utilities shared by the models."""

import json
import warnings
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expm1,
    from_json,
    greatest,
    isnull,
    lit,
    log1p,
    unwrap_udt,
    xxhash64,
    zip_with,
)

from wardledger.operators.joins import lookup
from wardledger.operators.quantiles import histogram_quantiles
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import stage

# Models train on data before this date and score data on or after it.
DEFAULT_CUTOFF = date(2019, 3, 1)

MAX_ITERATIONS = 200
HASHED_FEATURES = 2**13
# Precision (inverse variance) of the Gaussian prior on each coefficient.
PRIOR_PRECISION = 2.0
# Amounts are binned into log-scale histogram buckets that are 1% wide.
BUCKETS_PER_LOG_UNIT = 100
# Number of examples at which a group's own value and its parent's estimate have equal weight.
PARENT_WEIGHT = 8


class ConvergenceWarning(UserWarning):
    """A solver reached its iteration limit, so the fitted model may be suboptimal."""


def warn_if_unconverged(model_name: str, iterations: int, max_iterations: int) -> None:
    """Warn if a solver reached its iteration limit."""
    if iterations >= max_iterations:
        message = f"the model of {model_name} had not converged after {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)


def with_predicted_probability(
    training: DataFrame,
    scoring: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a logistic regression and add ``score``, the probability of label 1, to ``scoring``.

    String features are hashed, so null and unseen values need no special handling. Identical
    examples are first aggregated into one weighted row, so the cost of a solver iteration depends
    only on the number of distinct examples.
    """
    spark = training.sparkSession
    weighted_examples = stage(
        training.groupBy(label_col, *feature_cols).count(), "training-cells"
    )
    example_count = weighted_examples.agg(F.sum("count")).first()[0] or 0
    # One featureless example per class keeps the fit defined for empty or single-class data.
    pseudo_examples = spark.range(0, 2, 1, 1).select(
        col("id").alias(label_col), lit(1).alias("count")
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=PRIOR_PRECISION / (example_count + 2),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(hasher.transform(union_by_name([weighted_examples, pseudo_examples])))
    warn_if_unconverged(label_col, model.summary.totalIterations, max_iterations)
    return hasher.transform(scoring).select(
        *scoring.columns, _probability_expr(model).alias("score")
    )


def with_smoothed_median(
    training: DataFrame,
    scoring: DataFrame,
    amount_col: str,
    hierarchy: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add an estimate of a non-negative amount using hierarchically smoothed group medians.

    Starting from the global median, each column of ``hierarchy`` blends in the median of the next
    subgroup, with more weight for subgroups that have more examples. Medians minimise the absolute
    error and are robust to outliers.
    """
    bucket = F.round(log1p(greatest(amount_col, lit(0))) * BUCKETS_PER_LOG_UNIT)
    histogram = (
        training.groupBy(*hierarchy, bucket.alias("bucket"))
        .count()
        .withColumn("group", explode(array(_hierarchy_group_ids(hierarchy))))
        .groupBy("group", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    median_buckets = histogram_quantiles(
        histogram,
        "group",
        "bucket",
        "count",
        {"middle": Fraction(1, 2)},
        F.sum("count").alias("n"),
    )
    median = expm1(col("middle") / BUCKETS_PER_LOG_UNIT).alias("own")
    return _with_shrinkage_estimate(
        scoring, median_buckets.select("group", median, "n"), hierarchy, output_col
    )


def with_smoothed_mean(
    training: DataFrame,
    scoring: DataFrame,
    value_col: str,
    hierarchy: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Like ``with_smoothed_median``, but use means so that estimates sum to the true total."""
    grouped = training.withColumn(
        "group", explode(array(_hierarchy_group_ids(hierarchy)))
    ).groupBy("group")
    # Decimal sums are order-independent, which keeps the estimates deterministic.
    mean = avg(col(value_col).cast("decimal(28,8)")).cast("double")
    means = grouped.agg(mean.alias("own"), count("*").alias("n"))
    return _with_shrinkage_estimate(scoring, means, hierarchy, output_col)


def _with_shrinkage_estimate(
    scoring: DataFrame,
    group_stats: DataFrame,
    hierarchy: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Shrink each group's ``own`` value towards its parent's estimate, more so for small ``n``."""
    weight = (col("n") / (col("n") + PARENT_WEIGHT)).alias("trust")
    group_stats = stage(group_stats.select("group", "own", weight), "group-values")
    group_ids = _hierarchy_group_ids(hierarchy)
    segments = (
        scoring.select(*hierarchy)
        .distinct()
        .withColumn(output_col, lit(None).cast("double"))
    )
    smoothed = col(output_col) + col("trust") * (col("own") - col(output_col))
    for group_id in group_ids:
        segments = segments.join(group_stats, group_id == col("group"), "left")
        segments = segments.select(
            *hierarchy, coalesce(smoothed, "own", output_col).alias(output_col)
        )
    estimates = stage(
        segments.select(group_ids[-1].alias("group"), output_col), "estimates"
    )
    scored = lookup(scoring.withColumn("group", group_ids[-1]), estimates, "group")
    return scored.drop("group").fillna({output_col: 0.0})


def _hierarchy_group_ids(hierarchy: Sequence[str]) -> list[Column]:
    return [_group_id(hierarchy[:depth]) for depth in range(len(hierarchy) + 1)]


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the model's predicted probability from sparse ``features``.

    ``model.transform`` would serialize the training summary, and with it the session, into every
    task. That fails in Spark 4.1 once the session has observed any metric.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"], vector["values"], lambda index, value: weights[index] * value
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))


def _group_id(columns: Sequence[str]) -> Column:
    """Hash the columns into a group id that distinguishes null positions and hierarchy depths."""
    return xxhash64(lit(len(columns)), *columns, *map(isnull, columns))
