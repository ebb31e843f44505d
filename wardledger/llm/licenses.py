"""Detect the license of every file in a directory tree using only Spark SQL functions.

A *passage* is a line, paragraph or comment block, or the full text of a license file. Passages are
compared with license templates by the cosine similarity of sparse TF-IDF vectors. A file with no
direct match inherits from the license file in its nearest enclosing directory.

A term's weight is the square root of its count, multiplied by its IDF across licenses.
Out-of-vocabulary terms get the maximum IDF. IDF is not computed over the corpus, because that would
down-weight the terms of widely used licenses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    length,
    lit,
    log1p,
    lower,
    negative,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.license_templates import standard_templates
from wardledger.operators.aggregates import deduplicate, top_row_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.sources.folders import stage

SIMILARITY_THRESHOLD = 0.75
# A single shared term is not enough, even with a high IDF: "mit" is also a German word.
MIN_SHARED_TERMS = 2
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+)?(\.(md|rst|txt|lesser))?$"
)

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_EMPTY_LINE_PATTERN = r"\n[ \t\r]*\n"
_LINE_WITHOUT_TERMS_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Detect the license of each ``(doc_id, path, text)`` row using ``(license, text)`` templates.

    Returns ``doc_id``, ``path``, ``license``, ``similarity`` and ``stated_in`` (the path of the
    file containing the match). The last three are null if no license applies. Each passage is
    matched to its most similar template, and each file takes the match with the highest dot product
    (``evidence``), so a full text outranks a brief mention. Ties are broken by license name and
    path. An unmatched license file gets ``NOASSERTION`` and still overrides ancestor licenses.

    All rows are returned, including duplicates. A row with null or empty text can only inherit a
    license, and a row with a null path cannot inherit one. Other columns are ignored.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    postings = stage(_build_inverted_index(templates), "license-postings")
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    scanned = files.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        _extract_candidate_passages(is_license_file, postings, threshold).alias(
            "passages"
        ),
    )
    scanned = stage(scanned, "license-passages").withColumn(
        "wording", _passages_dedup_key()
    )
    matches = stage(_find_best_matches(scanned, postings, threshold), "license-matches")

    with_passages = scanned.filter(size("passages") > 0).drop("passages")
    detected = lookup(with_passages, matches, "wording", "left").unionByName(
        scanned.filter(size("passages") == 0).drop("passages"), allowMissingColumns=True
    )
    license_id = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    finding = struct(
        license_id.alias("license"), "similarity", col("path").alias("stated_in")
    )
    detected = detected.select(
        "doc_id",
        "path",
        "is_license_file",
        "evidence",
        regexp_extract("path", "(?s)^(.*/)", 1).alias("directory"),
        when(license_id.isNotNull(), finding).alias("own"),
    )
    detected = stage(detected, "license-stated")
    resolved = lookup(
        detected,
        stage(_resolve_directory_licenses(detected), "license-inherited"),
        "directory",
        "left",
    )
    resolved = resolved.select(
        "doc_id", "path", coalesce("own", "inherited").alias("finding")
    )
    return resolved.select("doc_id", "path", "finding.*")


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _passages_dedup_key() -> Column:
    """Hash a file's passages so that files with the same header are matched only once."""
    return xxhash64(transform("passages", lambda terms: xxhash64(terms)))


def _build_inverted_index(templates: DataFrame) -> DataFrame:
    """Index the templates as ``(term, idf, template, license, weight)`` postings.

    ``idf`` is scaled to 1 for terms unique to one license. Weights are L2-normalized per template.
    """
    valid_templates = templates.select("license", "text").dropna().distinct()
    num_licenses = valid_templates.select("license").distinct().count()
    counts = valid_templates.select(
        "license",
        xxhash64("license", "text").alias("template"),
        explode(_extract_terms(lower("text"))).alias("term"),
    )
    counts = counts.groupBy("license", "template", "term").count()
    idf = log1p(num_licenses / count_distinct("license")) / log1p(
        lit(max(num_licenses, 1))
    )
    weighted = counts.join(counts.groupBy("term").agg(idf.alias("idf")), "term")
    weight = sqrt("count") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return weighted.select(
        "term", "idf", "template", "license", (weight / norm).alias("weight")
    )


def _extract_candidate_passages(
    is_license_file: Column, postings: DataFrame, threshold: float
) -> Column:
    """Return the terms of each passage in ``text`` that could reach the threshold.

    The squared cosine similarity cannot exceed the fraction of a passage's terms that are in the
    template vocabulary. This bound prunes nearly all of the corpus during the scan, with no false
    negatives. A multi-line passage can reach that fraction only if one of its lines does, so most
    files are tokenized only once.
    """
    vocabulary = [row.term for row in postings.select("term").distinct().collect()]
    text = lower(coalesce("text", lit("")))

    def is_candidate(terms: Column) -> Column:
        num_known_terms = size(F.filter(terms, lambda term: term.isin(vocabulary)))
        return num_known_terms >= greatest(size(terms) * threshold**2, lit(1))

    def tokenize_and_filter(passages: Column) -> Column:
        return F.filter(transform(passages, _extract_terms), is_candidate)

    def add_block_candidates(lines: Column) -> Column:
        full_text = when(is_license_file, array(text)).otherwise(array())
        blocks = array_union(
            split(text, _LINE_WITHOUT_TERMS_PATTERN), split(text, _EMPTY_LINE_PATTERN)
        )
        candidates = array_union(
            lines, tokenize_and_filter(array_union(blocks, full_text))
        )
        return when(size(lines) > 0, candidates).otherwise(lines)

    return transform(
        array(tokenize_and_filter(split(text, "\n"))), add_block_candidates
    )[0]


def _find_best_matches(
    scanned: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the best match's ``license``, ``similarity`` and ``evidence`` per ``wording`` key."""
    deduped = deduplicate(scanned.filter(size("passages") > 0), "wording", "passages")
    passages = deduped.select(
        "wording", posexplode("passages").alias("passage", "terms")
    )
    counts = passages.select("wording", "passage", explode("terms").alias("term"))
    counts = counts.groupBy("wording", "passage", "term").count()
    idfs = broadcast_if_small(postings.select("term", "idf").distinct())
    tf_idf = sqrt("count") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(tf_idf**2).over(Window.partitionBy("wording", "passage")))
    vectors = counts.join(idfs, "term", "left").select(
        "wording", "passage", "term", tf_idf.alias("own"), norm.alias("length")
    )
    dot_product = F.sum(col("own") * col("weight"))
    # Round so that equal similarities tie regardless of floating-point summation order.
    similarities = (
        vectors.join(broadcast_if_small(postings), "term")
        .groupBy("wording", "passage", "template", "license")
        .agg(
            F.round(dot_product / F.max("length"), 9).alias("similarity"),
            F.round(dot_product, 9).alias("evidence"),
            count("*").alias("shared_terms"),
        )
        .filter(
            (col("similarity") >= threshold) & (col("shared_terms") >= MIN_SHARED_TERMS)
        )
    )
    tiebreaker = col("license")
    per_passage = top_row_per_group(
        similarities, ["wording", "passage"], [negative("similarity"), tiebreaker]
    )
    best = top_row_per_group(
        per_passage, "wording", [negative("evidence"), tiebreaker, col("passage")]
    )
    return best.select("wording", "license", "similarity", "evidence")


def _resolve_directory_licenses(detected: DataFrame) -> DataFrame:
    """Resolve the license of each ``directory`` from the nearest license file in or above it."""
    license_files = detected.filter("is_license_file").selectExpr(
        "directory AS ancestor",
        "own AS inherited",
        "-nvl(evidence, 0) AS doubt",
        "path",
    )
    dir_licenses = top_row_per_group(
        license_files, "ancestor", [col("doubt"), col("path")]
    )
    dir_licenses = stage(
        dir_licenses.select("ancestor", "inherited"), "license-directories"
    )
    prefixes = expr("""transform(
            sequence(0, regexp_count(directory, '/')),
            depth -> if(depth = 0, '', substring_index(directory, '/', depth) || '/')
        )""")
    ancestors = (
        detected.select("directory")
        .distinct()
        .withColumn("ancestor", explode(prefixes))
    )
    candidates = lookup(ancestors, dir_licenses, "ancestor")
    nearest = top_row_per_group(candidates, "directory", [negative(length("ancestor"))])
    return nearest.select("directory", "inherited")
