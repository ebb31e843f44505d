"""Cluster providers into peer groups to compare billing patterns among similar providers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from wardledger.models.learning import MAX_ITERATIONS, warn_if_unconverged
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse


def provider_billing_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 5,
    min_charges: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster service providers into peer groups by billing pattern, using k-means.

    Each provider has three features: the shares of their charges billed by the hospital, performed
    outside the posting department, and billed under another provider.
    """
    warehouse = open_warehouse(spark, source)
    provider_col = "service_provider_durable_key"
    feature_flags = {
        "hospital_share": warehouse.rules.is_hospital(),
        "away_share": col("service_department_key") != col("department_key"),
        "supervised_share": col("billing_provider_durable_key") != col(provider_col),
    }
    charges = (
        warehouse.charges()
        .filter(f"amount > 0 AND {provider_col} > 0")
        .withColumns(feature_flags)
    )
    shares = (
        deduplicate_transactions(charges, provider_col, *feature_flags)
        .groupBy(provider_col)
        .agg(
            count("*").alias("charge_count"),
            *((count_if(name) / count("*")).alias(name) for name in feature_flags),
        )
        .filter(col("charge_count") >= min_charges)
    )
    shares = stage(shares, "billing-shares")
    if shares.isEmpty():
        return shares.withColumn("cluster_id", lit(0))
    feature_vectors = shares.withColumn(
        "features", array_to_vector(array(*feature_flags))
    )
    kmeans = KMeans(
        k=clusters, seed=0, maxIter=max_iterations, predictionCol="cluster_id"
    )
    model = kmeans.fit(feature_vectors)
    warn_if_unconverged("peer groups", model.summary.numIter, max_iterations)
    return model.transform(feature_vectors).drop("features")
