"""Tests that a line is dropped exactly when its template recurs across documents (synthetic data)."""

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, tuples
from wardledger.llm import line_templates
from wardledger.llm.line_templates import drop_recurring_lines, find_recurring_templates

NAMES = generate_text(1, 90).split()
TOPICS = generate_text(2, 3).split()
PASSAGE = generate_text(3, 60)


def collect_texts(df) -> list[tuple]:
    return tuples(df.select("doc_id", "text"))


def make_boilerplate_lines(n: int) -> list[str]:
    return [
        f"Posted by {NAMES[n]} in {TOPICS[n % 3]} with no comments so far",
        f"2020-01-{n} request took {3 * n}ms",
        f"Dear reader {NAMES[n]} {PASSAGE}",
    ]


def test_variable_fields_become_wildcards_in_leaf_shared_by_all_documents(
    spark, at_scale
):
    # Each unique line maps to the same leaf as the first boilerplate line.
    unique_lines = [f"Posted by {generate_text(100 + n, 8)}" for n in range(90)]
    docs = documents(
        spark,
        [
            (n, "\n".join([unique_lines[n], *make_boilerplate_lines(n)]))
            for n in range(90)
        ],
    )
    cleaned_df = drop_recurring_lines(docs, keep_first=False, count_as="dropped")
    assert_same_rows(collect_texts(cleaned_df), enumerate(unique_lines))
    assert tuples(cleaned_df.select("dropped").distinct()) == [(3,)]
    assert_same_rows(
        tuples(find_recurring_templates(docs)),
        [
            ("Posted by <*> in <*> with no comments so far", 90),
            ("<*> request took <*>", 90),
            (f"Dear reader <*> {PASSAGE}", 90),
        ],
    )


@pytest.mark.parametrize("is_large_leaf", [False, True])
def test_matches_long_line_with_scattered_variable_tokens(
    spark, monkeypatch, is_large_leaf
):
    def make_line(word: str, step: int = 10) -> str:
        tokens = generate_text(7, 204).split()
        return " ".join(
            word if n > 1 and n % step == 0 else token for n, token in enumerate(tokens)
        )

    if is_large_leaf:
        monkeypatch.setattr(line_templates, "GATHERED_FIELDS", 100)
    rows = [
        (1, make_line("one")),
        (2, f"{make_line('two')}\nown"),
        (3, make_line("three", step=1)),
    ]
    cleaned_df = drop_recurring_lines(documents(spark, rows))
    assert_same_rows(collect_texts(cleaned_df), [rows[0], (2, "own"), rows[2]])
    assert tuples(find_recurring_templates(documents(spark, rows))) == [
        (make_line("<*>"), 2)
    ]


def test_keeps_superficially_similar_lines(spark):
    similar_lines = [
        [
            "1 2 3 4",
            "Chapter one",
            "of the red door",
            "the same start and then a few more",
        ],
        ["5 6 7 8", "Chapter two", "of the red barn", "the same start and then one"],
        ["twice within one document", "twice within one document", "", " "],
        ["", " ", "THE SAME START AND THEN ONE"],
    ]
    rows = list(enumerate(map("\n".join, similar_lines)))
    assert_same_rows(
        collect_texts(drop_recurring_lines(documents(spark, rows), keep_first=False)),
        rows,
    )


def test_line_reaching_min_documents_is_kept_only_in_lowest_doc_id(spark):
    rows = [
        (3, "in three\nin two\nown"),
        (1, "first\nin three\nin three"),
        (2, " in \t three\r\n\nin two\nin three"),
        (2, " in \t three\r\n\nin two\nin three"),
        (3, "same id\nin three"),
        (4, "in three"),
        (None, "in three\nin two"),
    ]
    assert_same_rows(
        collect_texts(drop_recurring_lines(documents(spark, rows), min_documents=3)),
        [
            (3, "in two\nown"),
            rows[1],
            *[(2, "\nin two")] * 2,
            (3, "same id"),
            (4, ""),
            rows[-1],
        ],
    )


def test_preserves_edge_case_texts_long_texts_and_extra_columns(spark):
    long_text = generate_text(4, 60_000).replace(" ", "x\n")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, f"{long_text}\nThe end."),
    ]
    cleaned_df = drop_recurring_lines(documents(spark, rows))
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    extra_values = ("extra",) * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        tuples(cleaned_df),
        [row + extra_values for row in [*rows[:-1], (11, "The end.")]],
    )
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_masks_numbers_regardless_of_whitespace_if_half_the_tokens_are_words(spark):
    rows = [
        (1, "página 1 de 20\nv1 2 3 beta"),
        (2, "\tpágina  7b de\x0b9 \r\nv4 5 6 beta\n\x0c\r"),
    ]
    cleaned_df = drop_recurring_lines(documents(spark, rows))
    assert_same_rows(collect_texts(cleaned_df), [rows[0], (2, "v4 5 6 beta\n\x0c\r")])


def test_detects_variable_field_in_very_long_line(spark):
    long_line = generate_text(5, 200_000)
    rows = [
        (1, f"{long_line} one"),
        (2, f"{long_line} two\nown"),
        (3, generate_text(6, 200_001)),
    ]
    cleaned_df = drop_recurring_lines(documents(spark, rows))
    assert_same_rows(collect_texts(cleaned_df), [rows[0], (2, "own"), rows[2]])
