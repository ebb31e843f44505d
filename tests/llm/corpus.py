"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row line lines cut tokens score start length ids digest copy shard load text_hash payload "
    "content host verdict rule dimensions directory passages a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "é\u00a0\u2003 z \n\n  It's\r\n'll 12,5\x00",
    "字" * 30_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words without digits. Texts from different seeds rarely share a word."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits),
        generate_text(~seed, num_edits).split(),
    ):
        words[position] = f"{word}q"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with conflicting extra columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def union_find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def brute_force_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    """Compare all pairs and return (id, shingle count, lowest id in group, keep flag) per text."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for left_id, left in shingle_sets.items()
        for right_id, right in shingle_sets.items()
        if left_id < right_id
        and (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    group_ids = union_find_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n) for n in shingle_sets
    ]
