"""Dashboard metrics built from mergeable sketches and histograms to avoid shuffling the ledger."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    trunc,
    when,
)

from wardledger.operators.quantiles import histogram_quantiles
from wardledger.operators.sizing import largest_input_bytes
from wardledger.operators.skew import SkewProfile
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

# 2^13 HyperLogLog (HLL) registers give distinct counts a standard error of about 1%.
DISTINCT_SKETCH_BITS = 13
# The error of a frequency estimate is at most 3.5 * row count / FREQUENT_ITEMS_TRACKED.
FREQUENT_ITEMS_TRACKED = 10_000
# Approximate input size whose sketches are merged by a single task.
INPUT_BYTES_PER_SHARD = 128 * 2**30

# Grain labels for the department/month cube, indexed by grouping ID.
GRAINS = ("department_month", "department", "month", "total")
QUANTILES = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients and encounters with charges by service department and month.

    Subtotals union the underlying HLL sketches, so a patient is counted once per subtotal.
    """
    warehouse = open_warehouse(spark, source)
    cube_keys = ["service_department_key", "service_month"]
    distinct_count_keys = {
        "patient_estimate": "patient_durable_key",
        "encounter_estimate": "encounter_key",
    }
    charges_df = warehouse.charges().filter(isnotnull("service_department_key"))

    def build_hll_sketch(key: str) -> Column:
        return hll_sketch_agg(when(col(key) > 0, col(key)), DISTINCT_SKETCH_BITS)

    return (
        with_calendar_date(
            charges_df, warehouse["dates"], "service_date_key", "service_date"
        )
        .withColumn("service_month", trunc("service_date", "month"))
        .groupBy(*cube_keys, _sketch_merge_salt(charges_df))
        .agg(
            count("*").alias("rows"),
            *(build_hll_sketch(key).alias(key) for key in distinct_count_keys.values()),
        )
        .cube(*cube_keys)
        .agg(
            get(lit(list(GRAINS)), grouping_id().cast("int")).alias("grain"),
            F.sum("rows").alias("charge_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(key)).alias(name)
                for name, key in distinct_count_keys.items()
            ),
        )
        .select("grain", *cube_keys, "charge_rows", *distinct_count_keys)
    )


def approx_charge_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return p50, p90 and p99 of positive charges per department and billing system.

    Amounts come from price lists, so their histogram is as small as a quantile sketch and cheaper
    to build. The results are therefore exact and deterministic.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ["service_department_key", "billing_system"]
    charges_df = (
        warehouse.charges()
        .filter(warehouse.rules.is_reported_system())
        .filter("amount > 0")
    )
    histogram_df = stage(
        charges_df.groupBy(*group_keys, "amount").count(), "amount-histogram"
    )
    row_count = F.sum("count").alias("charge_rows")
    return histogram_quantiles(
        histogram_df,
        group_keys,
        "amount",
        "count",
        QUANTILES,
        row_count,
        skew=SkewProfile(histogram_df, group_keys),
    )


def approx_frequent_procedures(
    spark: SparkSession, source: Source, min_share: float = 0.0015
) -> DataFrame:
    """Return billing provider/procedure pairs in at least ``min_share`` of a system's charge rows.

    Counts come from a frequent-items sketch; the error is at most 0.035% of the system's row count.
    """
    warehouse = open_warehouse(spark, source)
    provider_key = "billing_provider_durable_key"
    top_k = min(int(2 / min_share), FREQUENT_ITEMS_TRACKED)
    pair_expr = f"concat({provider_key}, ':', procedure_code)"
    charges_df = warehouse.charges().filter(warehouse.rules.is_reported_system())
    return (
        charges_df.dropna(subset=[provider_key, "procedure_code"])
        .groupBy("billing_system", _sketch_merge_salt(charges_df))
        .agg(
            count("*").alias("rows"),
            expr(
                f"approx_top_k_accumulate({pair_expr}, {FREQUENT_ITEMS_TRACKED}) AS sketch"
            ),
        )
        .groupBy("billing_system")
        .agg(
            F.sum("rows").alias("system_rows"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS frequent"
            ),
        )
        .select(
            "billing_system",
            "system_rows",
            inline("frequent").alias("pair", "row_estimate"),
        )
        .filter(col("row_estimate") >= col("system_rows") * min_share)
        .selectExpr(
            "billing_system",
            f"CAST(split(pair, ':', 2)[0] AS BIGINT) AS {provider_key}",
            "split(pair, ':', 2)[1] AS procedure_code",
            "system_rows",
            "row_estimate",
        )
    )


def _sketch_merge_salt(df: DataFrame) -> Column:
    """Return a salt column that spreads the first sketch merge across tasks for large inputs."""
    num_shards = largest_input_bytes(df) // INPUT_BYTES_PER_SHARD + 1
    return (spark_partition_id() % num_shards).alias("shard")
