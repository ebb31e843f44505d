"""Parquet tables that are updated incrementally in batches.

Each batch is an immutable subfolder that becomes visible to readers only once it is complete.
As a result, an interrupted write leaves the last complete snapshot readable, batch writes are
idempotent, and their cost scales with the size of the change rather than the size of the table.
Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from wardledger.functions.flags import first_match
from wardledger.operators.aggregates import top_n_per_group
from wardledger.operators.joins import lookup, split_join_candidates
from wardledger.operators.skew import SkewProfile, is_large
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import (
    ScratchFolderRegistry,
    is_write_complete,
    empty_dataframe,
    overwrite_writer,
    list_subfolders,
)
from wardledger.sources.key_ranges import KeyRanges
from wardledger.sources.schemas import LONG, schema_of
from wardledger.sources.sinks import store_clustered

INITIAL_STATE_BATCH = 0
PARTS_PER_MERGE = 10
TOP_LEVEL = 3

_PART_NAME_PATTERN = re.compile(
    r"batch-(?P<last>\d+)(-from-(?P<first>\d+)-level-(?P<level>\d+))?"
)
_WRITTEN_IN = "written_in_batch"
_DELETED = "is_deleted"
_METADATA_SCHEMA = schema_of(**{_WRITTEN_IN: LONG, _DELETED: BooleanType()})


class _Part(NamedTuple):
    """A table part covering batches ``first`` to ``last``, at compaction level ``level``."""

    last: int
    level: int
    first: int

    @classmethod
    def named(cls, name: re.Match) -> "_Part":
        return cls(
            int(name["last"]),
            int(name["level"] or 0),
            int(name["first"] or name["last"]),
        )

    @property
    def name(self) -> str:
        suffix = f"-from-{self.first:09}-level-{self.level}" if self.level else ""
        return f"batch-{self.last:09}{suffix}"


class AppendTable:
    """An append-only table with tiered compaction.

    Every ten recent parts at the same level are compacted into one part at the next level. A row is
    therefore rewritten at most ``TOP_LEVEL`` times; batch 0, the initial state, is never rewritten.
    Superseded parts are retained for active readers until the next compaction, then removed if this
    instance wrote them. ``superseded_folders`` lists those left by earlier runs.

    Files are sorted by the integer column ``clustered_by`` so that ``matching`` can skip most of a
    large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        clustered_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._order = [clustered_by] if clustered_by else []
        self._own_folders = ScratchFolderRegistry(spark)
        self._known_extremes: dict[tuple[_Part, str], list] = {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return any(part.first <= batch_id <= part.last for part in self._live_parts())

    def next_batch(self) -> int:
        """Return the ID following the last complete batch, or 0 if there is none."""
        live_parts = self._live_parts()
        return live_parts[-1].last + 1 if live_parts else 0

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return the rows of the part containing it."""
        live_parts = self._live_parts()
        batch_parts = [
            part for part in live_parts if part.first <= batch_id <= part.last
        ]
        if not batch_parts:
            if live_parts and live_parts[-1].last > batch_id:
                raise ValueError(
                    f"batch {batch_id} comes after {live_parts[-1].last} in {self._folder}"
                )
            self._merge_recent_parts(live_parts)
            batch_parts = [_Part(batch_id, 0, batch_id)]
            typed_df = rows.select([col(f.name).cast(f.dataType) for f in self._schema])
            sorted_df = (
                typed_df.sortWithinPartitions(self._order) if self._order else typed_df
            )
            overwrite_writer(sorted_df).parquet(
                self._own_folders.claim(self._path(batch_parts[0]))
            )
        return self._read_parts(batch_parts)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the snapshot as of batch ``through``, defaulting to the last complete batch.

        The snapshot preceding the latest batch and the initial state are always available.
        """
        parts = self._live_parts(through)
        return self._current(self._read_parts(parts), parts)

    def matching(self, keys: DataFrame, through: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match the single-column DataFrame ``keys``."""
        parts = self._live_parts(through)
        return self._current(self._read_matching(parts, keys), parts)

    def compact(self) -> None:
        """Compact all batches after the initial state into one part."""
        parts = [
            part for part in self._live_parts() if part.last != INITIAL_STATE_BATCH
        ]
        if len(parts) > 1:
            self._merge(parts)

    def superseded_folders(self) -> list[str]:
        """Return the folders that have been superseded by a compacted part."""
        live_parts = self._live_parts()
        superseded = [
            part
            for part in self._parts()
            if live_parts and part < live_parts[-1] and part not in live_parts
        ]
        return [self._path(part) for part in superseded]

    def _current(self, stored_df: DataFrame, parts: list[_Part]) -> DataFrame:
        return stored_df

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _merge_recent_parts(self, live_parts: list[_Part]) -> None:
        live_parts = [part for part in live_parts if part.last != INITIAL_STATE_BATCH]
        for level in range(TOP_LEVEL):
            recent_parts = live_parts[-PARTS_PER_MERGE:]
            if [part.level for part in recent_parts] == [level] * PARTS_PER_MERGE:
                live_parts[-PARTS_PER_MERGE:] = [
                    self._merge(recent_parts, retire=level == 0)
                ]

    def _merge(self, parts: list[_Part], retire: bool = True) -> _Part:
        if retire:
            self._own_folders.remove(self.superseded_folders())
        merged_part = _Part(
            parts[-1].last, max(part.level for part in parts) + 1, parts[0].first
        )
        merged_df = self._fold(self._read_parts(parts)).select(self._schema.names)
        folder = self._own_folders.claim(self._path(merged_part))
        store_clustered(merged_df, folder, self._order or merged_df.columns[:1])
        return merged_part

    def _parts(self) -> list[_Part]:
        matches = map(
            _PART_NAME_PATTERN.fullmatch, list_subfolders(self._spark, self._folder)
        )
        return sorted(_Part.named(match) for match in matches if match)

    def _live_parts(self, through: int | None = None) -> list[_Part]:
        """Return the most compacted complete parts that cover each batch once, oldest first."""
        live_parts = []
        for part in reversed(self._parts()):
            is_in_range = through is None or part.first <= through
            is_covered = bool(live_parts) and part.last >= live_parts[-1].first
            if (
                is_in_range
                and not is_covered
                and is_write_complete(self._spark, self._path(part))
            ):
                live_parts.append(part)
        if through is not None and live_parts and live_parts[0].last > through:
            raise ValueError(
                f"the state after batch {through} of {self._folder} is merged away"
            )
        return live_parts[::-1]

    def _read_parts(self, parts: list[_Part]) -> DataFrame:
        return self._read_paths([self._path(part) for part in parts])

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _read_matching(self, parts: list[_Part], keys: DataFrame) -> DataFrame:
        (key,), stored_df = keys.columns, self._read_parts(parts)
        if is_large(stored_df):
            key_ranges = KeyRanges.covering(keys, key)
            file_stats = [
                stats for part in parts for stats in self._extremes(part, key)
            ]
            candidate_paths = [
                unquote(path)
                for path, *bounds in file_stats
                if key_ranges.overlaps(*bounds)
            ]
            stored_df = self._read_paths(candidate_paths).filter(
                key_ranges.contains(key)
            )
        return lookup(stored_df, keys, key, "left_semi").select(stored_df.columns)

    def _extremes(self, part: _Part, key: str) -> list:
        """Return the path and min/max key of each file in a part. Results are cached."""
        if (part, key) not in self._known_extremes:
            keys_df = (
                self._read_parts([part]).select("_metadata.file_path", key).dropna()
            )
            file_stats_df = keys_df.groupBy("file_path").agg(F.min(key), F.max(key))
            self._known_extremes[part, key] = file_stats_df.collect()
        return self._known_extremes[part, key]

    def _path(self, part: _Part) -> str:
        return f"{self._folder}/{part.name}"


class _VersionedTable(AppendTable):
    """A merge-on-read table that stores row versions and resolves them with ``_fold``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        clustered_by: str | None,
    ):
        super().__init__(
            spark, folder, StructType([*schema, *_METADATA_SCHEMA]), clustered_by
        )
        self._columns = schema.names

    def _current(self, stored_df: DataFrame, parts: list[_Part]) -> DataFrame:
        latest_df = self._fold(stored_df) if len(parts) > 1 else stored_df
        return latest_df.filter(~col(_DELETED)).select(self._columns)


class KeyedTable(_VersionedTable):
    """A table with one row per key, in which each batch upserts and deletes rows.

    Null is a valid key value. By default the last write wins. If a ``version`` column is given, the
    row with the highest version wins, regardless of its batch. ``matching`` takes one of the key
    columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        version: str = _WRITTEN_IN,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, folder, schema, clustered_by)
        self._keys = list(keys)
        self._version = version

    def merge(
        self, batch_id: int, rows: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Write a batch with at most one row per key, and return the affected keys."""
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        changes_df = rows.withColumns(
            {_WRITTEN_IN: lit(batch_id), _DELETED: is_deleted}
        )
        return self.append(batch_id, changes_df).select(self._keys)

    def keys_ever_matching(self, values_df: DataFrame) -> DataFrame:
        """Return the keys with any stored version matching the single-column ``values_df``."""
        return self._read_matching(self._live_parts(), values_df).select(self._keys)

    def changes_since(self, batch_id: int, status_col: str) -> DataFrame:
        """Return the current rows with ``status_col`` set to ``new``, ``changed`` or ``same``."""
        latest_first = Window.partitionBy(*self._keys).orderBy(
            desc_nulls_last(self._version)
        )
        all_versions = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        payload = struct(
            *(name for name in self._columns if name not in self._keys), _DELETED
        )
        previous_payload = F.first(
            when(col(_WRITTEN_IN) <= batch_id, payload), ignorenulls=True
        )
        # Struct comparison treats null fields as equal.
        is_new = expr(f"earlier.{_DELETED} IS NOT FALSE")
        is_unchanged = col("earlier") == payload
        return (
            self._read_parts(sorted({*self._live_parts(batch_id), *self._live_parts()}))
            .withColumns(
                {
                    "earlier": previous_payload.over(all_versions),
                    "age": row_number().over(latest_first),
                }
            )
            .filter(f"age = 1 AND NOT {_DELETED}")
            .withColumn(
                status_col,
                first_match([(is_new, "new"), (is_unchanged, "same")], "changed"),
            )
            .select(*self._columns, status_col)
        )

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        # Keep tombstones so that a late-arriving older version cannot restore a deleted row.
        return top_n_per_group(
            stored_df, self._keys, [desc_nulls_last(self._version)], 1, "newest"
        )


class GroupedTable(_VersionedTable):
    """A table in which each batch replaces all rows for a set of non-null key values."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        super().__init__(spark, folder, schema, key)
        self._key = key

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all existing rows for ``keys`` and insert ``rows`` in their place."""
        change_dfs = [
            keys.withColumn(_DELETED, lit(True)),
            rows.withColumn(_DELETED, lit(False)),
        ]
        self.append(
            batch_id, union_by_name(change_dfs).withColumn(_WRITTEN_IN, lit(batch_id))
        )

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        latest_batch_df = (
            stored_df.filter(_DELETED)
            .groupBy(self._key)
            .agg(F.max(_WRITTEN_IN).alias("latest"))
        )
        return lookup(stored_df, latest_batch_df, self._key).filter(
            col(_WRITTEN_IN) == col("latest")
        )

    def _current(self, stored_df: DataFrame, parts: list[_Part]) -> DataFrame:
        """Return the current rows. For large tables, identify them by key and batch ID alone.

        Each version of a group is either current or superseded, so ruling out one implies the
        other. Only the few rows that remain candidates after both ``split_join_candidates`` calls
        are shuffled.
        """
        if len(parts) < 2 or not is_large(stored_df):
            return super()._current(stored_df, parts)
        version_cols = [self._key, _WRITTEN_IN]
        latest_batch = F.max(when(col(_DELETED), col(_WRITTEN_IN)))
        is_latest = latest_batch.over(Window.partitionBy(self._key)).eqNullSafe(
            col(_WRITTEN_IN)
        )
        stored_df = stored_df.filter(isnotnull(self._key))
        versions_df = (
            stored_df.select(*version_cols, _DELETED)
            .distinct()
            .withColumn("_valid", is_latest)
        )
        versions_df = versions_df.filter(~col(_DELETED))
        current_df = versions_df.filter("_valid").select(version_cols)
        superseded_df = versions_df.filter("NOT _valid")
        records_df = stored_df.filter(~col(_DELETED))
        candidates_df, _ = split_join_candidates(records_df, current_df, version_cols)
        ambiguous_df, known_current_df = split_join_candidates(
            candidates_df, superseded_df, version_cols
        )
        # Avoid a semi join: Spark would push it below the candidate filters and shuffle every row.
        confirmed_df = lookup(
            ambiguous_df,
            current_df,
            version_cols,
            skew=SkewProfile(records_df, version_cols),
        )
        return union_by_name([known_current_df, confirmed_df]).select(self._columns)
