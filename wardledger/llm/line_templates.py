"""Remove boilerplate lines whose template recurs across documents, using only Spark SQL functions.

Templates are inferred with a fixed-depth parse tree, as in log parsing (He et al., 2017). Each line
is routed to a *leaf* by its token count and leading tokens. The remaining tokens are its *fields*.
A field is variable if it occurs in far fewer of the leaf's lines than the line's constant part.
Frequency counts replace the usual incremental clustering, so templates are independent of line
order and no leaf has to fit in a single task.
"""

import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    ltrim,
    nvl2,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from wardledger.operators.aggregates import deduplicate
from wardledger.operators.joins import lookup, split_join_candidates, sparse_lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import stage, stage_result

WILDCARD = "<*>"
# Leaves with more fields than this are aggregated across tasks. This does not affect the result.
GATHERED_FIELDS = 2**20

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
# Matches an entire token that contains a digit.
_NUMERIC_TOKEN_PATTERN = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


@dataclass(frozen=True)
class TemplateTree:
    """Line parser that splits on whitespace and treats tokens containing a digit as variable.

    A template must keep at least ``constant_share`` of a line's tokens; otherwise the line is its
    own template. Words become wildcards only if at least ``constant_tokens`` tokens stay constant,
    since shorter matches occur by chance in prose. Every token after the leading tokens is a field,
    regardless of line length.
    """

    leading_tokens: int = 2
    constant_share: float = 0.5
    constant_tokens: int = 4

    def normalise(self, lines: DataFrame) -> DataFrame:
        """Drop blank lines, collapse whitespace, mask numeric tokens and add ``n_tokens``."""
        line = col("line")
        n_tokens = col("n_tokens")
        needs_cleanup = col("is_irregular")
        collapsed = when(needs_cleanup, regexp_replace(line, r"\s+", " ")).otherwise(
            line
        )
        has_enough_words = (
            n_tokens - regexp_count(line, lit(_NUMERIC_TOKEN_PATTERN))
            >= n_tokens * self.constant_share
        )
        masked = when(
            needs_cleanup & has_enough_words,
            regexp_replace(line, _NUMERIC_TOKEN_PATTERN, WILDCARD),
        )
        return (
            lines.filter(ltrim(line, lit(string.whitespace)) != "")
            .withColumn(
                "is_irregular", line.contains("  ") | line.rlike(r"[0-9\x09-\x0D]")
            )
            .withColumn("line", trim(collapsed))
            .withColumn("n_tokens", size(split(line, " ")))
            .withColumn("line", masked.otherwise(line))
            .drop("is_irregular")
        )

    def parse(self) -> list[Column]:
        """Return ``leaf``, ``form`` and ``fields`` hashes and the minimum constant field count."""
        n_tokens = col("n_tokens")
        n_leading = self.leading_tokens
        min_constant = greatest(
            ceil(n_tokens * self.constant_share), lit(self.constant_tokens)
        )
        prefix = substring_index("line", " ", n_leading)
        fields = F.slice(split("line", " "), n_leading + 1, n_tokens)
        return [
            xxhash64(n_tokens, prefix).alias("leaf"),
            xxhash64("line").alias("form"),
            transform(fields, lambda field: F.hash(field)).alias("fields"),
            greatest(min_constant - n_leading, lit(1)).cast("int").alias("needed"),
        ]


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    If ``keep_first`` is set, the document with the lowest ``doc_id`` keeps these lines, so no
    template is lost from the corpus. ``count_as`` names a column for the number of removed lines.

    All rows and columns are returned. Blank lines, null texts and rows with a null id are left
    unchanged. Rows sharing an id count as one document, and a line counts once per document.
    """
    find_removals = partial(_cuts, documents, min_documents, keep_first, tree)
    removals = stage_result(documents.sparkSession, find_removals, "line-cuts")

    rows = documents.select(*_document_key(), struct("*").alias("row"))
    # The removals table grows with the corpus, so always use a sort-merge join.
    candidates, unaffected = split_join_candidates(
        rows, removals, _DOCUMENT_KEY_COLUMNS
    )
    joined = union_by_name(
        [
            candidates.join(removals.hint("merge"), _DOCUMENT_KEY_COLUMNS, "left"),
            unaffected,
        ]
    ).withColumn("lines", when(isnotnull("cut"), split("row.text", "\n")))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "cut")
    clean_text = array_join(
        transform(retained_indices, lambda idx: get("lines", idx)), "\n"
    )
    row = col("row").withField("text", nvl2("cut", clean_text, "row.text"))
    if count_as:
        row = row.withField(count_as, coalesce(array_size("cut"), lit(0)))
    return joined.select(inline(array(row)))


def find_recurring_templates(
    documents: DataFrame, min_documents: int = 2, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` removes, with its ``n_documents``."""
    example = F.min(struct(*_DOCUMENT_KEY_COLUMNS, "line_no", "constant")).alias(
        "example"
    )
    examples = _aggregate_recurring_templates(
        _assign_line_templates(documents, tree), min_documents, example
    )
    example_list = collect_list(struct("line_no", "constant", "n_documents")).alias(
        "wanted"
    )
    examples_by_doc = (
        examples.select("example.*", "n_documents")
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(example_list)
    )
    texts = documents.select(*_document_key(), "text").dropDuplicates(
        _DOCUMENT_KEY_COLUMNS
    )
    with_lines = transform(
        array(split("text", "\n")),
        lambda doc_lines: transform(
            "wanted", lambda x: x.withField("line", doc_lines[x.line_no])
        ),
    )
    lines = lookup(texts, examples_by_doc, _DOCUMENT_KEY_COLUMNS, skew=NO_SKEW).select(
        inline(with_lines[0])
    )

    # Sort per-position flags to avoid searching ``constant`` once per token on long lines.
    positions = sequence(
        lit(-tree.leading_tokens), col("n_tokens") - tree.leading_tokens - 1
    )
    constant_positions = coalesce("constant", positions)
    constant_flags = transform(
        constant_positions,
        lambda pos: struct(pos.alias("at"), lit(True).alias("shown")),
    )
    other_flags = transform(
        array_except(positions, constant_positions),
        lambda pos: struct(pos.alias("at"), (pos < 0).alias("shown")),
    )
    tokens = zip_with(
        split("line", " "),
        sort_array(concat(constant_flags, other_flags)),
        lambda token, flag: when(flag.shown, token).otherwise(WILDCARD),
    )
    template = array_join(tokens, " ")
    return tree.normalise(lines).select(template.alias("template"), "n_documents")


def _document_key() -> list[Column]:
    """Return the document join key. The text hash distinguishes different texts sharing an id."""
    return [col("doc_id"), F.hash("text").alias("text_hash")]


def _cuts(
    documents: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    """Return the line numbers to remove (``cut``) for each affected document."""
    lines = _assign_line_templates(documents, tree)
    recurring = stage(
        _aggregate_recurring_templates(lines, min_documents), "line-recurring"
    )
    duplicates = lookup(lines, recurring.select("template", "first_doc_id"), "template")
    if keep_first:
        duplicates = duplicates.filter("doc_id != first_doc_id")
    return duplicates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        collect_set("line_no").alias("cut")
    )


def _assign_line_templates(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's location and ``template``, with ``constant`` positions if fields vary."""
    numbered = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = documents.filter(isnotnull("doc_id")).select(*_document_key(), "text")
    lines = tree.normalise(lines.select(*_DOCUMENT_KEY_COLUMNS, numbered))
    lines = stage(
        lines.select(*_DOCUMENT_KEY_COLUMNS, "line_no", *tree.parse()), "line-forms"
    )
    templates = stage(_infer_templates(lines), "line-generalised")
    templated = lookup(
        lines.select(*_DOCUMENT_KEY_COLUMNS, "line_no", "form"),
        templates,
        "form",
        "left",
    )
    templated = templated.withColumn("template", coalesce("template", "form")).drop(
        "form"
    )
    return stage(templated, "line-templates")


def _infer_templates(lines: DataFrame) -> DataFrame:
    """Return ``form``, ``template`` and ``constant`` for distinct lines similar to another line.

    A field's support is the number of distinct lines in the leaf that contain it. Each line's
    fields are ranked by descending support, and the field at rank ``needed`` sets the baseline.
    Fields with at most half the baseline support are variable.
    """
    distinct_lines = stage(
        deduplicate(lines, "form", "leaf", "needed", "fields"), "line-distinct"
    )
    ranked = sort_array(collect_list(struct("support", "position", "field")), asc=False)
    candidates = (
        sparse_lookup(
            _explode_fields(distinct_lines),
            stage(_count_shared_fields(distinct_lines), "line-fields"),
            "field",
        )
        .groupBy("form", "needed")
        .agg(ranked.alias("ranked"))
        .filter(size("ranked") >= col("needed"))
    )
    baseline_support = get("ranked", col("needed") - 1).support
    constant_fields = F.filter(
        "ranked", lambda field: 2 * field.support > baseline_support
    )
    template = xxhash64(constant_fields["field"])
    return candidates.select(
        "form", template.alias("template"), constant_fields.position.alias("constant")
    )


def _explode_fields(distinct_lines: DataFrame) -> DataFrame:
    return distinct_lines.select(
        "*", posexplode("fields").alias("position", "value")
    ).select(
        "form",
        "needed",
        "position",
        _field_key(col("value"), col("position")).alias("field"),
    )


def _field_key(value: Column, position: Column) -> Column:
    return xxhash64("leaf", position, value)


def _count_shared_fields(distinct_lines: DataFrame) -> DataFrame:
    """Return each ``field`` shared by multiple distinct lines, with the line count as ``support``.

    Most leaves are small, so their duplicates are found by sorting an array, which avoids
    shuffling one row per token.
    """

    def find_duplicates(keys: Column) -> Column:
        return F.filter(keys, lambda key, idx: key == get(keys, idx + 1))

    leaf_sizes = distinct_lines.groupBy("leaf").agg(F.sum(size("fields")).alias("size"))
    large_leaves = stage(
        leaf_sizes.filter(col("size") > GATHERED_FIELDS).select("leaf"),
        "line-large-leaves",
    )
    large_leaf_counts = _explode_fields(
        lookup(distinct_lines, large_leaves, "leaf", "left_semi")
    ).groupBy("field")
    large_leaf_counts = large_leaf_counts.agg(count("*").alias("support")).filter(
        "support > 1"
    )

    small_leaves = lookup(distinct_lines, large_leaves, "leaf", "left_anti").groupBy(
        "leaf"
    )
    small_leaves = small_leaves.agg(collect_list("fields").alias("lines")).filter(
        size("lines") > 1
    )
    keys = flatten(transform("lines", lambda fields: transform(fields, _field_key)))
    duplicates = explode(transform(array(sort_array(keys)), find_duplicates)[0]).alias(
        "field"
    )
    small_leaf_counts = (
        small_leaves.select(duplicates)
        .groupBy("field")
        .agg((count("*") + 1).alias("support"))
    )
    return union_by_name([large_leaf_counts, small_leaf_counts])


def _aggregate_recurring_templates(
    lines: DataFrame, min_documents: int, *extra_aggs: Column
) -> DataFrame:
    doc_count = count_distinct("doc_id").alias("n_documents")
    counts = lines.groupBy("template").agg(
        doc_count, F.min("doc_id").alias("first_doc_id"), *extra_aggs
    )
    return counts.filter(col("n_documents") >= min_documents)
