"""Tests that the jobs and the pipeline match reference implementations on a realistic corpus."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_groups,
    documents,
    replace_random_words,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows, create_df, read_table, tuples
from wardledger.llm import queries
from wardledger.llm.__main__ import main
from wardledger.sources.folders import stage


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_cli_archives_pages_with_sizes_and_digests(spark, sample, tmp_path):
    main(
        [
            "archived_pages",
            sample,
            f"{tmp_path}/list",
            "--files",
            f"{tmp_path}/archives",
        ]
    )
    assert any(tmp_path.glob("archives/*.warc.zst"))
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_table(sample, "pages")
    }
    assert_same_rows(
        [row[:3] for row in tuples(spark.read.parquet(f"{tmp_path}/list"))],
        [
            (n, len(html), hashlib.sha1(html).hexdigest())
            for n, html in payloads.items()
        ],
    )


def test_stored_and_packed_token_ids_match_tokenizer(spark, sample, texts):
    tokens_by_doc = {n: token_ids(texts[n], 2) for n in sorted(texts)}
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert_same_rows(
        tuples(queries.stored_token_ids(spark, sample)),
        [
            (n, start, len(tokens_by_doc[n]), checksum(tokens_by_doc[n]))
            for n, start in zip(tokens_by_doc, starts)
        ],
    )
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in pieces:
        doc_tokens = [*tokens_by_doc[piece.doc_id][:-1], 1]
        assert piece.ids_crc32 == checksum(
            doc_tokens[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.95 * 2048 * len({piece.sequence_id for piece in pieces})


def test_near_duplicates_match_brute_force(spark, sample, texts):
    groups_df = queries.near_duplicate_documents(spark, sample)
    assert_same_rows(tuples(groups_df), brute_force_groups(texts, 2))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample, texts):
    items = [row["text"] for row in read_table(sample, "benchmark")]
    expected = [(n, any(item in text for item in items)) for n, text in texts.items()]
    flags_df = queries.benchmark_contamination(spark, sample).select(
        "doc_id", "contaminated"
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(tuples(flags_df), expected)


def test_predicts_held_out_labels(spark, sample):
    scores_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in scores_by_id.items()
    )
    labels = [
        row
        for row in read_table(sample, "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [scores_by_id[row["doc_id"]].predicted == row["quality"] for row in labels]
        )
        > 0.97
    )


def test_line_deduplication_keeps_each_line_in_one_document(spark, sample, texts):
    def extract_lines(doc_texts) -> list[str]:
        return [line for text in doc_texts for line in set(text.split("\n")) if line]

    remaining = extract_lines(
        row.text for row in queries.deduplicated_lines(spark, sample).collect()
    )
    assert (
        len(remaining)
        == len(set(remaining))
        > 0.95 * len(set(extract_lines(texts.values())))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A synthetic corpus directory with data for each pipeline stage to remove."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_rows = [
        (n, f"{generate_text(n, 200)}\nAll about us on page {n}") for n in range(60)
    ]
    low_quality_rows = [
        (n, generate_text(n, 200).upper().replace(" ", "!! ")) for n in range(60, 90)
    ]
    injected_rows = [
        (100, clean_rows[5][1]),
        (101, replace_random_words(clean_rows[6][1], 2, 1)),
        (
            102,
            f"{generate_text(102, 170)} {generate_text(999, 30)}\nAll about us on page 7",
        ),
        clean_rows[7],
        (None, generate_text(103, 200)),
        *enumerate(EDGE_CASE_TEXTS[:3], 110),
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    tables = {
        "documents": documents(
            spark, [*clean_rows, *low_quality_rows, *injected_rows]
        ).selectExpr("*", "0 AS n_chars"),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, generate_text(999, 30))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


def test_each_pipeline_stage_removes_expected_data(spark, folder):
    docs = raw_docs = queries.read_corpus_table(spark, folder, "documents")
    remaining_bad_ids = []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, folder), name)
        assert docs.dtypes == raw_docs.dtypes
        remaining_bad_ids.append(
            {row.doc_id for row in docs.collect()} - set(range(60))
        )
    assert remaining_bad_ids == [
        {100, 101, 102, None},
        {100, 101, 102, None},
        {102},
        set(),
    ]
    expected = {n: generate_text(n, 200) for n in range(60)}
    expected[0] += "\nAll about us on page 0"
    assert_same_rows(
        tuples(docs.select("doc_id", "text", "n_chars")),
        [(n, text, len(text)) for n, text in expected.items()],
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, folder).select(
        "doc_id", "ids_crc32"
    )
    assert_same_rows(
        tuples(packed_df),
        [(n, checksum(token_ids(text, 1))) for n, text in expected.items()],
    )


def test_line_shared_by_few_dissimilar_documents_is_kept_once(spark, folder):
    passage = generate_text(1, 121)
    short_line = generate_text(2, 6)
    original = generate_text(3, 200)
    rows = [
        (1, f"{passage}\n{generate_text(4, 25)}"),
        (2, f"{passage}\n{generate_text(5, 25)}\n{short_line}"),
        (3, f"{original}\n{short_line}"),
        (4, f"{original}\n{short_line}\n{generate_text(6, 5)}"),
    ]
    docs = documents(spark, rows).selectExpr("*", "0 AS n_chars")
    for name, stage_fn in corpus_pipeline.STAGES[1:-1]:
        docs = stage(stage_fn(spark, docs, folder), name)
    expected = [rows[0], (2, f"{generate_text(5, 25)}\n{short_line}"), (3, original)]
    assert_same_rows(
        tuples(docs.select("doc_id", "text", "n_chars")),
        [(n, text, len(text)) for n, text in expected],
    )


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_corpus_table(spark, folder, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
