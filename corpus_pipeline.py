"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema, including extra columns, and every stage accepts an empty
DataFrame. The first stage drops texts with no words, and the third drops duplicate rows and rows
with a null id.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.line_templates import drop_recurring_lines
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.packing import pack_documents
from wardledger.llm.quality import keep_good
from wardledger.llm.queries import (
    PACKED_END_ID,
    read_corpus_table,
    sequence_checksums,
    fit_corpus_quality_model,
)
from wardledger.sources.folders import stage, stage_result

# Rarer lines are removed after near-deduplication, because near-duplicates only match while intact.
BOILERPLATE_MIN_DOCUMENTS = 10


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model trained on the corpus quality labels."""
    return keep_good(docs, fit_corpus_quality_model(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, which would make unrelated documents look similar."""
    return _remove_recurring_lines(docs, BOILERPLATE_MIN_DOCUMENTS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Any line still shared by two or more documents is then kept only in the one with the lowest id.
    """
    return _remove_recurring_lines(
        stage(drop_near_duplicates(docs), "corpus-merged"), min_documents=2
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and ``ids``."""
    return sequence_checksums(pack_documents(docs, PACKED_END_ID), "ids")


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_result(
            spark, partial(stage_fn, spark, docs, sf_dir), f"corpus-{name}"
        )
    return docs


def _remove_recurring_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Remove recurring lines, drop documents left blank, and update ``n_chars`` if present."""
    cleaned_df = drop_recurring_lines(docs, min_documents).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
