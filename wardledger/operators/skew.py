"""Detect groups that are too large for one task and split them by salting.

Skew is inherent in a warehouse: the laboratory's standing encounter, placeholder providers, null
keys. Adaptive query execution handles it only in plain joins between two fresh shuffles, never in
a window or in a join to an aggregate, so these operators handle it explicitly.

Hot groups are detected from a sample. The sample affects only how work is distributed: results
are exact whether or not a hot group is detected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardledger.operators.sizing import UNKNOWN_SIZE_BYTES, largest_input_bytes

HOT_GROUP_ROWS_SETTING = "spark.wardledger.skew.hotGroupRows"
MIN_INPUT_BYTES_SETTING = "spark.wardledger.skew.minInputBytes"
DEFAULT_HOT_GROUP_ROWS = 50_000
DEFAULT_MIN_INPUT_BYTES = 8 * 2**20

HOT_PARTITION_FRACTION = 0.25
# Groups outside the largest 1,000 each hold under 0.1% of the rows and are not salted.
MAX_HOT_GROUPS = 1_000
MAX_SALT_BUCKETS = 50_000
SAMPLED_INPUT_BYTES = 256 * 2**30
SAMPLED_ROWS_AT_THRESHOLD = 50
SALT_BUCKETS_AT_THRESHOLD = 4
# Rows take about 20x their on-disk size in a task's sort buffer and hash table.
STORED_BYTES_PER_TASK = 8 * 2**20
MAX_TASKS = 2**15

SALT_COLUMN = "_slice"
_WHOLE_TABLE = -1

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def is_large(rows: DataFrame) -> bool:
    """Return whether any source table is large enough to justify an extra optimisation job."""
    min_bytes = rows.sparkSession.conf.get(
        MIN_INPUT_BYTES_SETTING, str(DEFAULT_MIN_INPUT_BYTES)
    )
    return largest_input_bytes(rows) >= int(min_bytes)


@dataclass(frozen=True)
class HotGroups:
    """Hot values of the key columns, stored as a mapping from key hash to salt bucket count.

    A group whose hash collides with a hot group's is also salted, which is harmless.
    """

    keys: Sequence[str]
    slices: Mapping[int, int]
    slice_rows: int

    def __bool__(self) -> bool:
        return bool(self.slices)

    def fingerprint(self) -> Column:
        """Return a null-safe hash of the row's key values."""
        return xxhash64(*self.keys)

    def contains(self) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hot_hashes})" if self else "false"
        )

    def slice_count(self) -> Column:
        """Return the number of salt buckets for the row's group."""
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.slices.items()
        )
        return when(
            self.contains(), expr(f"map({entries})")[self.fingerprint()]
        ).otherwise(1)

    def any_slice(self, rows: DataFrame) -> Column:
        """Return a uniformly distributed salt for rows in a hot group, and 0 for all other rows.

        The salt depends on row content and input partition but not on row order, so it is stable
        across task retries. Including the partition ID spreads exact duplicates across buckets.
        """
        if not self:
            return lit(0)
        bigint_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        salt = pmod(F.hash(spark_partition_id(), *bigint_cols), self.slice_count())
        return when(self.contains(), salt).otherwise(0)

    def scatter(self, rows: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Assign each row to one of its group's salt buckets."""
        return rows.withColumn(salt_col, self.any_slice(rows))

    def replicate(self, rows: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row across its group's salt buckets to match the salted side of a join."""
        if not self:
            return rows.withColumn(salt_col, lit(0))
        return rows.withColumn(
            salt_col, explode(sequence(lit(0), self.slice_count() - 1))
        )


# Skips sampling for keys that are known to have few rows each.
NO_SKEW = HotGroups(keys=(), slices={}, slice_rows=1)


class SkewProfile:
    """Detect a table's hot groups for several groupings in one sampled pass, run on first use.

    A group is hot if it reaches the configured row threshold and would also fill a significant
    fraction of a shuffle partition. Small inputs are not sampled.

    Profile the source data before any shuffle: this scans only the key columns of a bounded number
    of files, and keys that are hot downstream are also hot at the source.
    """

    def __init__(self, rows: DataFrame, *groupings: Keys):
        self._rows = rows
        self._groupings = [as_key_list(grouping) for grouping in groupings]

    def hot(self, keys: Keys) -> HotGroups:
        """Return the hot groups of the first profiled grouping that is a subset of ``keys``."""
        for grouping_id, grouping in enumerate(self._groupings):
            if set(grouping) <= set(as_key_list(keys)):
                return self._slice(grouping, self._group_sizes[grouping_id])
        raise KeyError(
            f"no grouping within {keys} was profiled, only {self._groupings}"
        )

    def _slice(self, keys: list[str], sizes: dict[int, float]) -> HotGroups:
        rows_per_bucket = ceil(
            max(
                self._threshold / SALT_BUCKETS_AT_THRESHOLD,
                sum(sizes.values()) / MAX_SALT_BUCKETS,
            )
        )
        bucket_counts = {
            key_hash: ceil(size / rows_per_bucket) for key_hash, size in sizes.items()
        }
        return HotGroups(keys, bucket_counts, rows_per_bucket)

    @cached_property
    def _threshold(self) -> int:
        return self._setting(HOT_GROUP_ROWS_SETTING, DEFAULT_HOT_GROUP_ROWS)

    @cached_property
    def _group_sizes(self) -> list[dict[int, float]]:
        """Estimated row counts of the hot groups by key hash, for each grouping."""
        sizes: list[dict[int, float]] = [{} for _ in self._groupings]
        if not is_large(self._rows):
            return sizes
        top_groups = self._largest_groups(largest_input_bytes(self._rows))
        total_rows = max((row_count for _, _, row_count in top_groups), default=0)
        rows_per_partition = total_rows / self._setting(
            "spark.sql.shuffle.partitions", 200
        )
        for grouping_id, key_hash, row_count in top_groups:
            if (
                grouping_id != _WHOLE_TABLE
                and row_count >= rows_per_partition * HOT_PARTITION_FRACTION
            ):
                sizes[grouping_id][key_hash] = row_count
        return sizes

    def _largest_groups(self, input_bytes: int) -> list[tuple[int, int, float]]:
        """Return (grouping ID, key hash, estimated rows) for the largest groups and whole table."""
        rows, file_fraction = _sample_files(
            self._rows, input_bytes // SAMPLED_INPUT_BYTES
        )
        row_fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / self._threshold)
        pairs = [f"{_WHOLE_TABLE}, 0L"]
        pairs += [
            f"{i}, xxhash64({', '.join(keys)})"
            for i, keys in enumerate(self._groupings)
        ]
        top_groups = (
            rows.sample(row_fraction, seed=0)
            .selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (n, fingerprint)")
            .groupBy("n", "fingerprint")
            .count()
            .filter(f"count >= {self._threshold * row_fraction}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_GROUPS * len(self._groupings))
        )
        return [
            (i, key_hash, count / row_fraction / file_fraction)
            for i, key_hash, count in top_groups.collect()
        ]

    def _setting(self, name: str, default: int) -> int:
        return int(self._rows.sparkSession.conf.get(name, str(default)))


SkewHint = SkewProfile | HotGroups | None


def resolve_hot_groups(rows: DataFrame, keys: Keys, skew: SkewHint) -> HotGroups:
    """Return the hot groups for ``keys`` from the ``skew`` hint, or by sampling if there is none.

    Hot groups detected under other column names are applied to ``keys`` unchanged.
    """
    if isinstance(skew, HotGroups):
        return replace(skew, keys=as_key_list(keys))
    return (skew or SkewProfile(rows, keys)).hot(keys)


def task_count(*tables: DataFrame) -> int | None:
    """Return the number of tasks needed to keep partition size bounded as the tables grow.

    Returns ``None`` if all tables are small or any table's size is unknown.
    """
    total_bytes = sum(map(largest_input_bytes, tables))
    if not any(map(is_large, tables)) or total_bytes >= UNKNOWN_SIZE_BYTES:
        return None
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(min(ceil(total_bytes / STORED_BYTES_PER_TASK), MAX_TASKS), parallelism)


def repartition_if_large(
    rows: DataFrame, keys: Keys, skew: SkewHint = None
) -> DataFrame:
    """Repartition a large table by ``keys``, keeping partition size bounded as it grows.

    Spark sizes partitions by compressed bytes, which is too coarse for an aggregation that keeps
    nearly every row. Later aggregations and windows that include the keys need no further shuffle,
    unless there are hot groups: these are salted, so a second shuffle merges the partial results.
    """
    num_partitions = task_count(rows)
    if not num_partitions:
        return rows
    hot_groups = resolve_hot_groups(rows, keys, skew)
    if not hot_groups:
        return rows.repartition(num_partitions, *as_key_list(keys))
    return (
        hot_groups.scatter(rows)
        .repartition(num_partitions, *as_key_list(keys), SALT_COLUMN)
        .drop(SALT_COLUMN)
    )


def with_row_position(rows: DataFrame) -> DataFrame:
    """Add each row's index within its file so that salting distributes exact duplicates evenly.

    Without it, duplicates that land in the same partition stay together through chained lookups.
    """
    metadata = _file_metadata(rows)
    return (
        rows
        if metadata is None
        else rows.withColumn("row_position", metadata["row_index"])
    )


def _sample_files(rows: DataFrame, stride: int) -> tuple[DataFrame, float]:
    """Sample one in ``stride`` files and return their rows with the sampling fraction.

    Spark prunes the other files without opening them.
    """
    metadata = _file_metadata(rows) if stride > 1 else None
    if metadata is None:
        return rows, 1.0
    return rows.filter(pmod(xxhash64(metadata["file_path"]), stride) == 0), 1 / stride


def _file_metadata(rows: DataFrame) -> Column | None:
    """Return the Parquet ``_metadata`` column, or ``None`` for joined or aggregated rows."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return (
        metadata
        if "row_index" in rows.select(metadata).schema[0].dataType.names
        else None
    )
