"""Size checks for choosing join and window strategies. They read statistics and trigger no jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_BYTES = 8 * 2**20
# The size Spark reports for a table without statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame. An unknown size is treated as very large."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def largest_input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the largest source table in the query plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def file_count(rows: DataFrame) -> int:
    """Count the DataFrame's input files without fetching each path from the JVM."""
    return len(rows._jdf.inputFiles())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``SMALL_TABLE_BYTES``.

    Intended for tables that should stay small, such as the calendar. Larger tables fall back to
    Spark's regular shuffle join.
    """
    return broadcast(rows) if estimate_size_bytes(rows) <= SMALL_TABLE_BYTES else rows
