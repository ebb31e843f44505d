"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union by column name, prepending a ``tag_col`` that names each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def pad_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns from ``defaults`` or with null."""
    missing_cols = {
        name: lit(defaults.get(name)) for name in {*schema.names} - {*df.columns}
    }
    return df.withColumns(missing_cols).select(
        [col(f.name).cast(f.dataType) for f in schema]
    )
