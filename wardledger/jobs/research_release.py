"""De-identified encounters and their charges for external analysts."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    struct,
    to_json,
    when,
)

from wardledger.functions.measures import money_sum
from wardledger.functions.text import hmac_sha256
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.operators.joins import lookup
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.operators.windows import with_group_totals
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage, store
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

# This secret is public, so it is only suitable for demos.
DEMO_SECRET = "demo-secret"
MIN_PATIENTS = 11
CATEGORY_COLUMNS = ("patient_class", "encounter_type", "visit_type")
PATIENT_KEY = "patient_durable_key"


def encounter_research_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Write and return a pseudonymised release of countable encounters with valid patient keys.

    Keys are replaced with HMAC-SHA-256 tokens, which can only be reproduced with ``secret``. Dates
    are replaced with days since the patient's first encounter. Category combinations shared by
    fewer than ``min_patients`` patients are suppressed. A rerun overwrites ``output``.

    The secret appears in the query plan, so treat Spark's event logs as equally sensitive.
    """
    if output is not None and secret == DEMO_SECRET:
        warnings.warn(
            "anyone can reverse tokens made with the demonstration secret", stacklevel=2
        )
    warehouse = open_warehouse(spark, source)
    valid_encounters = warehouse["encounters"].filter(
        f"row_count = 1 AND encounter_key > 0 AND {PATIENT_KEY} > 0"
    )
    encounters = with_calendar_date(
        valid_encounters, warehouse["dates"], "date_key", "day"
    )
    encounters = encounters.withColumn("kind", to_json(struct(*CATEGORY_COLUMNS)))
    skew = SkewProfile(encounters, PATIENT_KEY, "kind")

    is_suppressed = (count_distinct(PATIENT_KEY) < min_patients).alias("suppressed")
    suppression_flags = stage(
        encounters.groupBy("kind").agg(is_suppressed), "encounter-kinds"
    )
    enriched = lookup(encounters, suppression_flags, "kind", skew=skew)
    enriched = with_group_totals(
        enriched, PATIENT_KEY, {"first_day": F.min("day")}, skew
    )
    release = lookup(
        enriched, _sum_amounts_by_encounter(warehouse), "encounter_key", "left", NO_SKEW
    ).select(
        hmac_sha256(secret, expr("'encounter:' || encounter_key")).alias(
            "encounter_token"
        ),
        hmac_sha256(secret, expr(f"'patient:' || {PATIENT_KEY}")).alias(
            "patient_token"
        ),
        datediff("day", "first_day").alias("study_day"),
        *(when(~col("suppressed"), col(name)).alias(name) for name in CATEGORY_COLUMNS),
        "suppressed",
        "pb_amount",
        "hb_amount",
    )
    # Repartition and sort by token so file layout and row order do not leak the original join keys.
    shuffled = release.repartition("encounter_token").sortWithinPartitions(
        "encounter_token"
    )
    return store(shuffled, warehouse.output_folder(output, "research-release"))


def _sum_amounts_by_encounter(warehouse: Warehouse) -> DataFrame:
    rules = warehouse.rules
    charges = warehouse.charges().filter(
        rules.is_reported_system() & (col("encounter_key") > 0)
    )
    agg_exprs = [
        money_sum(where=condition).alias(f"{name}_amount")
        for name, condition in rules.systems().items()
    ]
    deduplicated = deduplicate_transactions(
        charges, "encounter_key", "billing_system", "amount"
    )
    return deduplicated.groupBy("encounter_key").agg(*agg_exprs)
