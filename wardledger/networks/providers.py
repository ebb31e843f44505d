"""Provider network analysis: handoff centrality and care team detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from wardledger.analytics.patients import PATIENT_KEY, PROVIDER, patient_encounters
from wardledger.functions.measures import safe_divide
from wardledger.operators.graphs import detect_communities, page_rank
from wardledger.operators.joins import lookup
from wardledger.operators.skew import SkewProfile
from wardledger.operators.windows import with_group_totals
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse


def provider_handoff_rank(
    spark: SparkSession, source: Source, num_steps: int = 20
) -> DataFrame:
    """Rank providers by their centrality in the handoff graph.

    A handoff is an edge from an encounter's provider to another provider who performed a service
    charged on it, weighted by the number of such encounters. ``score`` is the PageRank score.
    """
    warehouse = open_warehouse(spark, source)
    services = (
        warehouse.charges()
        .selectExpr("encounter_key", "service_provider_durable_key AS target")
        .filter("encounter_key > 0 AND target > 0")
    )
    encounters = warehouse["encounters"].selectExpr(
        "encounter_key", f"{PROVIDER} AS source"
    )
    skew = SkewProfile(services, "encounter_key")
    handoffs = (
        lookup(
            services.distinct(),
            encounters.filter("source > 0"),
            "encounter_key",
            skew=skew,
        )
        .filter("source != target")
        .groupBy("source", "target")
        .count()
    )
    return page_rank(handoffs, num_steps).toDF(
        PROVIDER, "handoffs_in", "handoffs_out", "score"
    )


def provider_communities(
    spark: SparkSession, source: Source, max_steps: int = 200
) -> DataFrame:
    """Detect informal care teams: providers who share patients mostly with each other.

    Returns one row per provider. ``community_key`` is the team's lowest provider key. Of the
    provider's ``patient_count``, ``shared_patients`` also saw another provider and
    ``team_patients`` also saw another team member. ``team_share`` is
    ``team_patients / shared_patients``. A provider with no shared patients forms a team of one.
    Raises ``ConvergenceError`` if the teams do not converge within ``max_steps`` iterations.
    """
    encounters = patient_encounters(open_warehouse(spark, source)).filter(
        col(PROVIDER) > 0
    )
    skew = SkewProfile(encounters, PATIENT_KEY, PROVIDER)
    panels = encounters.select(PROVIDER, PATIENT_KEY).distinct()
    panels = stage(
        with_group_totals(panels, PATIENT_KEY, {"providers": count("*")}, skew),
        "panels",
    )
    labels = detect_communities(panels.filter("providers > 1"), max_steps)
    labels = stage(labels.toDF(PROVIDER, "team"), "teams")

    team_panels = lookup(panels, labels, PROVIDER, "left", skew)
    team_panels = team_panels.withColumn("team", coalesce("team", PROVIDER))
    provider_stats = (
        with_group_totals(
            team_panels, [PATIENT_KEY, "team"], {"team_providers": count("*")}, skew
        )
        .groupBy(PROVIDER, "team")
        .agg(
            count("*").alias("patient_count"),
            count_if(col("providers") > 1).alias("shared_patients"),
            count_if(col("team_providers") > 1).alias("team_patients"),
        )
    )
    team_aggs = {"community_key": F.min(PROVIDER), "community_size": count("*")}
    return with_group_totals(
        provider_stats, "team", team_aggs, SkewProfile(labels, "team")
    ).select(
        PROVIDER,
        *team_aggs,
        "patient_count",
        "shared_patients",
        "team_patients",
        safe_divide("team_patients", "shared_patients").alias("team_share"),
    )
