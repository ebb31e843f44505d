"""Jobs that run the operators on a corpus folder with production parameters.

The folder contains ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark`` as
``NAME.parquet``. Jobs that write files take an ``output`` folder; by default they write to the
shared scratch folder, where files are kept for the lifetime of the application.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    isnotnull,
    length,
    lit,
    negative,
    sha1,
)

from wardledger.llm.additive_model import AdditiveModel
from wardledger.llm.decontamination import find_leaks
from wardledger.llm.line_templates import drop_recurring_lines
from wardledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from wardledger.llm.neighbours import find_nearest_neighbours
from wardledger.llm.packing import pack_documents
from wardledger.llm.quality import THRESHOLD, fit_quality_model, with_quality_score
from wardledger.llm.token_files import read_token_files, write_token_files
from wardledger.llm.url_filter import ALLOW, BLOCK, UrlListRule, classify_urls
from wardledger.llm.warc import read_warc, resolve_revisits, write_warc
from wardledger.operators.aggregates import top_row_per_group
from wardledger.sources.folders import create_scratch_folder

STORED_END_ID = 2
PACKED_END_ID = 1
QUERY_SPACING = 100
URL_RULES = (
    UrlListRule(ALLOW, "org", "/"),
    UrlListRule(BLOCK, "example.org", "/es/"),
    UrlListRule(BLOCK, "example.org", "/en/1"),
    UrlListRule(ALLOW, "com", "/fr/"),
    UrlListRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from all training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_corpus_quality_model(
    spark: SparkSession, documents: DataFrame, source: str
) -> AdditiveModel:
    """Fit a quality model on ``documents`` using the corpus labels, excluding the holdout set."""
    return fit_quality_model(
        documents, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each payload's size and SHA-1."""
    folder = output or create_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, source, "pages"), folder)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = read_warc(spark, folder).withColumns(payload_columns).drop("payload")
    return resolve_revisits(records, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each one's stored position and checksum."""
    folder = output or create_scratch_folder(spark, "token-ids")
    write_token_files(
        read_corpus_table(spark, source, "documents"), folder, STORED_END_ID
    )
    stored_tokens = read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to rules learned from their results."""
    return classify_urls(read_corpus_table(spark, source, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best match."""
    documents = read_corpus_table(spark, source, "documents")
    leaks = find_leaks(
        documents, read_corpus_table(spark, source, "benchmark")
    ).distinct()
    order_by = [negative("similarity"), col("item_id")]
    best_matches = top_row_per_group(
        leaks, "doc_id", order_by, count("*").alias("n_items")
    )
    return (
        documents.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            coalesce("similarity", lit(0.0)).alias("similarity"),
        )
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the text quality of every document and flag those in the holdout set."""
    documents = read_corpus_table(spark, source, "documents")
    return with_quality_score(
        documents, fit_corpus_quality_model(spark, documents, source)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SPACING == 0), embeddings
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using word-bigram Jaccard similarity >= 0.8."""
    documents = read_corpus_table(spark, source, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    return sequence_checksums(
        pack_documents(read_corpus_table(spark, source, "documents"), PACKED_END_ID)
    )


def sequence_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, the CRC-32 of its token ids and any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines whose template appears in an earlier document."""
    texts = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return drop_recurring_lines(texts, count_as="n_dropped_lines")
