"""Market basket analysis of procedures that are charged together."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lit, size, try_divide, when

from wardledger.functions.measures import or_zero
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.operators.itemsets import mine_frequent_itemsets
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

MAX_BUNDLE_SIZE = 4
MIN_BASKETS = 5
BASKETS_PER_OCCURRENCE = 1_000


def procedure_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Find sets of two to four procedures that are frequently charged together, with exact counts.

    A basket holds the procedures charged for one patient, encounter and service date, net of
    reversals. A bundle must appear in at least five baskets and have at least 0.1% support.
    """
    keys = ["encounter_key", "patient_durable_key", "service_date_key"]
    baskets = build_procedure_baskets(open_warehouse(spark, source), keys)
    baskets = stage(baskets.select("codes"), "baskets")
    num_baskets = baskets.count()
    min_count = max(MIN_BASKETS, ceil(num_baskets / BASKETS_PER_OCCURRENCE))
    return mine_frequent_itemsets(baskets, "codes", min_count, MAX_BUNDLE_SIZE).select(
        *(get("items", i).alias(f"code_{i + 1}") for i in range(MAX_BUNDLE_SIZE)),
        "basket_count",
        try_divide("basket_count", lit(num_baskets)).alias("support"),
    )


def build_procedure_baskets(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    """Collect procedure codes into baskets by ``keys``, excluding null and placeholder keys.

    Codes with a positive net quantity go in ``codes`` and the rest in ``withdrawn``. Quantities are
    netted per code before collecting, so basket size is bounded by the code catalogue.
    """
    charges = warehouse.charges().filter(" AND ".join(f"{key} > 0" for key in keys))
    code = col("procedure_code")
    has_positive_quantity = col("quantity") > 0
    return (
        deduplicate_transactions(
            charges.filter(code.isNotNull()), *keys, code, "quantity"
        )
        .groupBy(*keys, code)
        .agg(or_zero(F.sum("quantity")).alias("quantity"))
        .groupBy(keys)
        .agg(
            collect_list(when(has_positive_quantity, code)).alias("codes"),
            collect_list(when(~has_positive_quantity, code)).alias("withdrawn"),
        )
        .filter(size("codes") > 0)
    )
