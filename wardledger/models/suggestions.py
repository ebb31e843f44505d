"""Suggest missing procedure charges based on similar encounters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    struct,
)

from wardledger.networks.procedures import build_procedure_baskets
from wardledger.operators.aggregates import top_n_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.skew import SkewHint, SkewProfile
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

SINGLE_CODE_HASHES = 3
CODE_PAIR_HASHES = 6
# Weight of a pseudo peer group with no codes, which shrinks low-support scores towards zero.
SCORE_SMOOTHING = 0.5
SCORE_DIGITS = 6

_BASKET_KEYS = ["encounter_key", "patient_durable_key"]


def missing_procedure_suggestions(
    spark: SparkSession, source: Source, min_score: float = 0.1, top: int = 3
) -> DataFrame:
    """Suggest procedures that were probably performed but not charged, for a coder to review.

    Each patient encounter is assigned to several peer groups of similar encounters. A missing
    procedure's ``score`` is its mean share among the peers across those groups, smoothed towards
    zero when the groups are small or few. The ``top`` highest-scoring procedures that reach
    ``min_score`` are returned. ``similar_encounters`` is the number of peers in the largest group
    containing the procedure. Procedures that were charged and then reversed are excluded.

    Comparing encounters by group rather than pairwise keeps the cost linear.
    """
    baskets = stage(
        build_baskets_with_peer_groups(open_warehouse(spark, source)), "baskets"
    )
    code_counts = _code_counts(baskets)
    skew = SkewProfile(baskets.select(explode("groups").alias("group")), "group")

    candidates = _candidates(
        baskets, code_counts, min_score - 10**-SCORE_DIGITS, top, skew
    )
    candidates = stage(candidates, "candidates")
    unresolved = candidates.select(*_BASKET_KEYS, "code", inline("unsure"))
    contributions = lookup(unresolved, code_counts, ["group", "code"], skew=skew)
    contributions = contributions.selectExpr(
        *_BASKET_KEYS, "code", "size", "count / (size + 1) AS share"
    )
    score = F.sum("share") / (F.max("weight") + SCORE_SMOOTHING)
    scored = (
        union_by_name([candidates.drop("unsure"), contributions])
        .repartition(*_BASKET_KEYS)
        .groupBy(*_BASKET_KEYS, col("code").alias("suggested_code"))
        .agg(
            F.round(score, SCORE_DIGITS).alias("score"),
            (F.max("size") - 1).alias("similar_encounters"),
        )
        .filter(col("score") >= min_score)
    )
    order = [desc("score"), col("suggested_code")]
    return top_n_per_group(scored, _BASKET_KEYS, order, top, "suggestion_rank")


def build_baskets_with_peer_groups(warehouse: Warehouse) -> DataFrame:
    """Build the procedure basket for each patient encounter and assign its peer ``groups``."""
    care_settings = warehouse["encounters"].select(
        "encounter_key", "department_key", "visit_type"
    )
    skew = SkewProfile(warehouse.charges(), "encounter_key")
    baskets = lookup(
        build_procedure_baskets(warehouse, _BASKET_KEYS),
        care_settings,
        "encounter_key",
        skew=skew,
    )
    return baskets.withColumn("groups", _peer_groups())


def _peer_groups() -> Column:
    """Return a basket's group ids, keyed by care setting, setting plus one code, and code pair.

    Codes are sampled with MinHash, so baskets with more overlap share more groups.
    """

    def build_minhash_sql(seed: int, num_codes: int) -> str:
        sorted_by_hash = f"sort_array(transform(codes, code -> struct(xxhash64({seed}, code), code)))"
        return f"sort_array(slice({sorted_by_hash}.code, 1, {num_codes}))"

    setting_cols = "department_key, visit_type"
    blocking_keys = [setting_cols]
    blocking_keys += [
        f"{setting_cols}, {build_minhash_sql(-seed - 1, 1)}"
        for seed in range(SINGLE_CODE_HASHES)
    ]
    blocking_keys += [build_minhash_sql(seed, 2) for seed in range(CODE_PAIR_HASHES)]
    return array_distinct(array([expr(f"xxhash64({key})") for key in blocking_keys]))


def _code_counts(baskets: DataFrame) -> DataFrame:
    """Count baskets per ``group`` and ``code``. The row with a null code holds the group size."""
    members = baskets.selectExpr("codes", "explode(groups) AS group")
    group_codes = members.selectExpr(
        "group", "explode(array_append(codes, NULL)) AS code"
    )
    return stage(group_codes.groupBy("group", "code").count(), "code-counts")


def _candidates(
    baskets: DataFrame,
    code_counts: DataFrame,
    min_score: float,
    top: int,
    skew: SkewHint,
) -> DataFrame:
    """Return each basket's missing codes that could reach ``min_score`` and rank in its ``top``.

    A mean reaches a threshold only if one of its terms does, so a candidate ``code`` must reach it
    (be ``typical``) in at least one group. Those groups contribute an exact ``share``, and ``size``
    is that of the largest. Any other group's contribution is bounded by its most frequent
    non-typical code, and the group is listed in ``unsure`` if it has such a code. Pruning on these
    bounds loses no suggestions and leaves few group-code pairs to look up.
    """
    is_frequent = f"held.count >= {min_score} * (size - 1)"
    group_stats = (
        code_counts.groupBy("group")
        .agg(
            F.max("count").alias("size"),
            expr(
                "collect_list(struct(code, count)) FILTER (WHERE code IS NOT NULL) AS counts"
            ),
        )
        .filter("size > 1")
        .selectExpr(
            "group",
            "size",
            f"map_from_entries(filter(counts, held -> {is_frequent})) AS typical",
            f"coalesce(array_max(filter(counts, held -> NOT {is_frequent}).count), 0) AS others",
        )
    )
    is_new_code = (
        "NOT array_contains(codes, code) AND NOT array_contains(withdrawn, code)"
    )
    members = baskets.withColumn("group", explode("groups"))
    peers = (
        lookup(members, group_stats, "group", skew=skew)
        .selectExpr(
            *_BASKET_KEYS,
            "if(others > 0, `group`, NULL) AS group",
            "size",
            "others",
            f"map_filter(typical, (code, held) -> {is_new_code}) AS typical",
        )
        .repartition(*_BASKET_KEYS)
        .groupBy(_BASKET_KEYS)
        .agg(
            expr("sum((size - 1) / (size + 1)) AS weight"),
            collect_list(struct("group", "size", "others", "typical")).alias("peers"),
        )
    )

    def build_share_sql(default_count: str) -> str:
        term = f"coalesce(peer.typical[code], {default_count}) / (peer.size + 1)"
        return f"aggregate(peers, 0D, (total, peer) -> total + {term})"

    bounds = f"""transform(
        array_distinct(flatten(transform(peers, peer -> map_keys(peer.typical)))),
        code -> named_struct('code', code, 'share', {build_share_sql("0")}, 'most', {build_share_sql("peer.others")})
    )"""
    pruning_threshold = f"""greatest(
        {min_score} * (weight + {SCORE_SMOOTHING}),
        get(sort_array(bounds.share, false), {top - 1}) - 2e-{SCORE_DIGITS} * (weight + {SCORE_SMOOTHING})
    )"""
    has_exact_count = "peer.typical[code] IS NOT NULL"
    unresolved_groups = (
        f"filter(peers, peer -> peer.others > 0 AND NOT {has_exact_count})"
    )
    return (
        peers.withColumn("bounds", expr(bounds))
        .withColumn("bar", expr(pruning_threshold))
        .selectExpr(
            *_BASKET_KEYS,
            "weight",
            "peers",
            "inline(filter(bounds, one -> one.most >= bar))",
        )
        .selectExpr(
            *_BASKET_KEYS,
            "weight",
            "code",
            "share",
            f"array_max(filter(peers, peer -> {has_exact_count}).size) AS size",
            f"transform({unresolved_groups}, peer -> named_struct('group', peer.group, 'size', peer.size))"
            " AS unsure",
        )
    )
