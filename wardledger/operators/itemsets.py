"""Frequent itemset mining with exact counts."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size, sort_array

from wardledger.operators.sizing import file_count

MIN_ITEMS_PER_TASK = 100_000
MAX_ITEMS_PER_TASK = 8_000_000


def mine_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that appear in at least ``min_count`` baskets.

    Returns each itemset as a sorted array ``items`` with its ``basket_count``. ``baskets`` is
    scanned several times and should be materialised first.

    Each basket is mined as a single-element sequence because PrefixSpan can cap the pattern length,
    whereas FP-growth would enumerate every subset of a large itemset shared by a few baskets.
    """
    sequences = baskets.filter(size(items_col) > 1).select(
        array(items_col).alias("sequence")
    )
    num_baskets, num_items = sequences.selectExpr(
        "count(*)", "sum(size(sequence[0]))"
    ).first()
    if num_baskets < min_count:
        patterns = sequences.filter("false").withColumn("freq", lit(0).cast("long"))
    else:
        # Baskets are small on disk but expensive to mine, so use at least one partition per core.
        num_partitions = max(
            baskets.sparkSession.sparkContext.defaultParallelism, file_count(baskets)
        )
        prefix_span = PrefixSpan(
            minSupport=(min_count - 0.5) / num_baskets,
            maxPatternLength=max_size,
            # Keep mining distributed for prefixes whose projected database is too big for one task.
            maxLocalProjDBSize=min(
                max(num_items // num_partitions, MIN_ITEMS_PER_TASK), MAX_ITEMS_PER_TASK
            ),
        )
        patterns = prefix_span.findFrequentSequentialPatterns(
            sequences.repartition(num_partitions)
        )
    return patterns.select(
        sort_array(col("sequence")[0]).alias("items"), col("freq").alias("basket_count")
    ).filter(size("items") > 1)
