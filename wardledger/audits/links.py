"""Referential integrity audits for keys and versions that make joins drop or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
)

from wardledger.functions.flags import first_match
from wardledger.functions.measures import or_zero, sum_where
from wardledger.operators.unions import union_by_name, union_with_tag
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

# For each fact table, map its foreign key columns to the tables they reference.
_CONTACT_FOREIGN_KEYS = {
    "date_key": "dates",
    "patient_durable_key": "patients",
    "provider_durable_key": "providers",
    "department_key": "departments",
}
FOREIGN_KEYS = {
    "encounters": _CONTACT_FOREIGN_KEYS,
    "visits": {
        **_CONTACT_FOREIGN_KEYS,
        "encounter_key": "encounters",
        "profile_key": "appointment_profiles",
    },
    "billing_transactions": {
        "encounter_key": "encounters",
        "service_date_key": "dates",
        "patient_durable_key": "patients",
        "service_provider_durable_key": "providers",
        "billing_provider_durable_key": "providers",
        "department_key": "departments",
        "service_department_key": "departments",
        "account_key": "accounts",
    },
}
VERSIONED_DIMENSION_KEYS = {
    "patients": "patient_durable_key",
    "providers": "provider_durable_key",
}
FINDINGS = ("null", "placeholder", "unknown", "multiplied", "matched")


def warehouse_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count fact rows by lookup outcome for every foreign key in the star schema.

    Each fact table is scanned once and pre-aggregated by key, so even a hot key contributes only
    one row per foreign key column to the join.
    """
    warehouse = open_warehouse(spark, source)
    target_tables = sorted(
        {
            target
            for foreign_keys in FOREIGN_KEYS.values()
            for target in foreign_keys.values()
        }
    )
    match_counts = union_with_tag(
        "target",
        {name: _count_matches_per_key(warehouse, name) for name in target_tables},
    )
    reference_counts = union_with_tag(
        "table_name",
        {name: _count_references_per_key(warehouse, name) for name in FOREIGN_KEYS},
    )
    finding = first_match(
        [
            (isnull("key"), "null"),
            (col("key") < 1, "placeholder"),
            (isnull("matches"), "unknown"),
            (col("matches") > 1, "multiplied"),
        ],
        "matched",
    )
    classified_keys = reference_counts.join(
        match_counts, ["target", "key"], "left"
    ).withColumn("finding", finding)
    # Add a row for every foreign key so that empty tables are reported too.
    values_sql = ", ".join(
        f"('{table}', '{column}')"
        for table in FOREIGN_KEYS
        for column in FOREIGN_KEYS[table]
    )
    all_foreign_keys = spark.sql(
        f"VALUES {values_sql} AS links (table_name, column_name)"
    )
    count_exprs = [
        or_zero(sum_where("uses", col("finding") == name)).alias(f"{name}_rows")
        for name in FINDINGS
    ]
    return (
        union_by_name([classified_keys, all_foreign_keys])
        .groupBy("table_name", "column_name")
        .agg(*count_exprs)
    )


def current_version_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients and providers without exactly one current version, with encounter counts."""
    warehouse = open_warehouse(spark, source)

    def find_invalid_keys(dimension: str, foreign_key: str) -> DataFrame:
        invalid_keys = (
            warehouse[dimension]
            .groupBy("durable_key")
            .agg(
                count("*").alias("version_rows"),
                count_if(col("is_current") == 1).alias("current_rows"),
            )
            .filter("current_rows != 1")
        )
        encounter_counts = warehouse["encounters"].groupBy(foreign_key).count()
        encounter_counts = encounter_counts.withColumnRenamed(
            foreign_key, "durable_key"
        )
        return invalid_keys.join(encounter_counts, "durable_key", "left").select(
            *invalid_keys.columns, or_zero("count").alias("encounter_rows")
        )

    findings = {
        name: find_invalid_keys(name, key)
        for name, key in VERSIONED_DIMENSION_KEYS.items()
    }
    return union_with_tag("dimension", findings)


def _count_references_per_key(warehouse: Warehouse, table: str) -> DataFrame:
    columns = list(FOREIGN_KEYS[table])
    target_tables = list(FOREIGN_KEYS[table].values())
    return (
        warehouse[table]
        .select(posexplode(array(columns)).alias("link", "key"))
        .groupBy("link", "key")
        .agg(count("*").alias("uses"))
        .withColumns(
            {
                "column_name": get(lit(columns), "link"),
                "target": get(lit(target_tables), "link"),
            }
        )
    )


def _count_matches_per_key(warehouse: Warehouse, table: str) -> DataFrame:
    if table in VERSIONED_DIMENSION_KEYS:
        versions = warehouse.current(table).groupBy(col("durable_key").alias("key"))
        return versions.agg(count("*").alias("matches"))
    primary_key = warehouse[table].columns[0]
    return warehouse[table].selectExpr(f"{primary_key} AS key", "1L AS matches")
