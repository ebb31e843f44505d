"""Filter URLs with an allow/block list, falling back to association rules mined from labels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardledger.operators.aggregates import top_n_per_group, top_row_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import empty_dataframe, stage

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULE_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, rarest string"


@dataclass(frozen=True)
class UrlListRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least ``min_count`` labelled URLs, a ``min_support`` fraction of all
    labelled URLs, and a ``min_confidence`` fraction of those containing its tokens. All tokens of
    every URL are considered.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.9


def extract_url_part(part_name: str, url: Column | str = "url") -> Column:
    """Extract the ``host``, ``path`` or ``query`` after the first ``://``.

    Returns an empty string if the URL is null or has no ``://``. The host includes any port and
    username, with ASCII letters lowercased.
    """
    part = coalesce(
        regexp_extract(url, _URL_PATTERN, _URL_PARTS.index(part_name) + 1), lit("")
    )
    return (
        translate(part, ascii_uppercase, ascii_lowercase)
        if part_name == "host"
        else part
    )


def url_tokens(url: Column | str = "url") -> Column:
    """Return a URL's distinct words and numbers, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(name: str) -> Column:
        words = regexp_extract_all(
            lower(extract_url_part(name, url)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(concat(*map(tokenize_part, _URL_PARTS)))


def apply_list_rules(pages: DataFrame, list_rules: Sequence[UrlListRule]) -> DataFrame:
    """Find the longest matching list rule for each page. Block rules win ties.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.
    """
    parsed_df = pages.select(
        "page_id",
        "url",
        *(extract_url_part(name).alias(name) for name in _URL_PARTS[:2]),
    )
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        list_rules, key=lambda rule: (len(str(rule)), rule.verdict == BLOCK)
    ):
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(
            rule.fits(parsed_df.host, parsed_df.path), rule_struct
        ).otherwise(best_match)
    return parsed_df.withColumn("found", best_match).select(
        *parsed_df.columns, "found.*"
    )


def mine_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from ``(url, verdict)`` rows to predict the verdict from URL tokens.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and the ``rarest`` token. A rule is
    pruned if removing one token gives a rule that is at least as confident. Input is deduplicated
    on URL and verdict so that a repeated URL cannot inflate support. Unknown verdicts and null URLs
    are ignored.
    """
    valid_df = labelled_df.filter(isnotnull("url") & col("verdict").isin(ALLOW, BLOCK))
    examples = valid_df.select("url", "verdict").distinct()
    examples = examples.select(
        xxhash64("url").alias("url"), "verdict", url_tokens().alias("all")
    )
    examples = stage(examples, "url-examples")
    num_examples = examples.count()
    if num_examples < max(config.min_count, 1):
        return empty_dataframe(
            labelled_df.sparkSession, StructType.fromDDL(_RULE_SCHEMA)
        )
    min_support = max(config.min_support, (config.min_count - 0.5) / num_examples)

    tokens = examples.select("url", "verdict", explode("all").alias("token"))
    frequent_tokens = (
        tokens.groupBy("token")
        .count()
        .filter(col("count") >= min_support * num_examples)
    )
    frequent_tokens = stage(frequent_tokens, "url-tokens")
    baskets = lookup(tokens, frequent_tokens, "token").groupBy("url", "verdict")
    baskets = baskets.agg(sort_array(collect_set("token")).alias("items"))
    baskets = stage(baskets.groupBy("items", "verdict").count(), "url-baskets")
    rules = union_by_name(
        list(_mine_discriminative_itemsets(baskets, min_support * num_examples))
    ).select(
        "tokens",
        "verdict",
        expr("hits / (hits + misses) AS confidence"),
        (col("hits") / num_examples).alias("support"),
    )
    rules = rules.filter(col("confidence") >= config.min_confidence)
    rules = _prune_redundant_rules(stage(rules, "url-mined"))
    rule_tokens = lookup(
        rules.withColumn("token", explode("tokens")), frequent_tokens, "token"
    )
    indexed_rules = top_row_per_group(
        rule_tokens, rules.columns, [col("count"), col("token")]
    )
    return stage(
        indexed_rules.select(*rules.columns, col("token").alias("rarest")), "url-rules"
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best mined rule for each distinct ``url`` that contains all tokens of some rule.

    The join key is each rule's rarest token, which keeps the number of candidates per URL small.
    Matches are ranked by confidence, then support, with block rules winning ties.
    """
    tokenized = urls.select("url", url_tokens().alias("own")).withColumn(
        "rarest", explode("own")
    )
    candidates = tokenized.join(broadcast_if_small(rules), "rarest")
    matches = candidates.filter(size(array_except("tokens", "own")) == 0).select(
        "url",
        array_join("tokens", " ").alias("tokens"),
        "verdict",
        "confidence",
        "support",
    )
    order_by = [desc("confidence"), desc("support"), desc("verdict"), asc("tokens")]
    return top_n_per_group(matches, "url", order_by, 1, "position").drop("position")


def classify_urls(
    pages: DataFrame,
    list_rules: Sequence[UrlListRule],
    labelled_df: DataFrame | None = None,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Classify each ``(page_id, url)`` row by list rules, then mined rules, defaulting to allow.

    Rules are mined from ``labelled_df`` if given, otherwise from pages that match a list rule.
    Returns ``page_id``, ``host``, ``path``, the matching list ``rule`` and ``verdict``, plus
    ``mined_rule`` and ``confidence`` where a mined rule applied. Every row is classified, including
    duplicates and rows with a null id. A null or malformed URL has an empty host and path and is
    allowed. Other columns are ignored.
    """
    classified_df = apply_list_rules(pages, list_rules)
    mined_rules = mine_rules(
        classified_df if labelled_df is None else labelled_df, config
    )
    mined_matches = match_rules(
        classified_df.filter(isnull("rule")), mined_rules
    ).selectExpr(
        "url", "verdict AS mined_verdict", "tokens AS mined_rule", "confidence"
    )
    verdict = coalesce("verdict", "mined_verdict", lit(ALLOW)).alias("verdict")
    return lookup(
        classified_df, stage(mined_matches, "url-matches"), "url", "left"
    ).select("page_id", "host", "path", "rule", verdict, "mined_rule", "confidence")


def _mine_discriminative_itemsets(
    baskets: DataFrame, min_hits: float
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size: ``tokens``, ``verdict``, ``hits``, ``misses``.

    Each token in an itemset must exclude a miss (a URL with the opposite verdict) that the other
    tokens match. Otherwise it cannot raise the confidence of the itemset or of any superset. This
    pruning loses no rules, and avoids combining tokens that always co-occur or that already
    determine the verdict.
    """
    candidates = baskets.withColumn("tokens", array().cast("array<string>"))
    frontier = None
    while True:
        candidates = candidates.select("*", explode("items").alias("token"))
        candidates = candidates.filter(
            "size(tokens) = 0 OR token > try_element_at(tokens, -1)"
        )
        candidates = candidates.withColumn(
            "tokens", concat("tokens", array("token"))
        ).drop("token")
        itemsets = _count_hits_and_misses(candidates).filter(col("hits") >= min_hits)
        itemsets = stage(itemsets, "url-frequent-sets")
        if frontier is not None:
            parents = frontier.selectExpr(
                "tokens AS shorter", "verdict", "misses AS before"
            )
            joined_df = lookup(
                _with_token_subsets(itemsets), parents, ["shorter", "verdict"]
            )
            improved_df = (
                joined_df.filter("misses < before").groupBy(itemsets.columns).count()
            )
            itemsets = stage(
                improved_df.filter("count = size(tokens)").drop("count"),
                "url-telling-sets",
            )
        yield itemsets
        frontier = itemsets.filter("misses > 0")
        if frontier.isEmpty():
            return
        candidates = lookup(
            candidates, frontier.select("tokens"), "tokens", "left_semi"
        )


def _count_hits_and_misses(candidates: DataFrame) -> DataFrame:
    totals = candidates.groupBy("tokens").agg(
        *(
            expr(f"sum(if(verdict = '{verdict}', count, 0))").alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    verdict_structs = [
        struct(
            lit(verdict).alias("verdict"),
            col(verdict).alias("hits"),
            col(opposite).alias("misses"),
        )
        for verdict, opposite in [(ALLOW, BLOCK), (BLOCK, ALLOW)]
    ]
    return totals.select("tokens", inline(array(verdict_structs)))


def _with_token_subsets(rules: DataFrame) -> DataFrame:
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    return rules.withColumn("shorter", explode(subsets))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    parents = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS general_confidence"
    )
    joined_df = lookup(
        _with_token_subsets(rules), parents, ["shorter", "verdict"], "left"
    )
    best_parent_df = joined_df.groupBy(rules.columns).agg(
        F.max("general_confidence").alias("best_general")
    )
    return best_parent_df.filter(
        "best_general IS NULL OR best_general < confidence"
    ).drop("best_general")
