"""Tests for cosine-based license detection and nearest-directory inheritance (synthetic data)."""

import random
from collections import Counter
from math import log1p, sqrt
from textwrap import fill, indent

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.license_templates import LICENSE_TEXTS
from wardledger.llm.licenses import scan_licenses

LONGEST_TEMPLATES = dict(sorted(LICENSE_TEXTS, key=lambda template: len(template[1])))


def files(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, path string, text string", rows)
    )


def header(license_id: str) -> str:
    notice = f"Copyright 2020 A. Nobody.\nAll rights reserved.\n\n{fill(LONGEST_TEMPLATES[license_id])}\n"
    return indent(notice, "# ", lambda line: True) + "\nimport os\n"


def test_files_use_declared_license_or_inherit_nearest(spark, at_scale):
    tree = {
        "LICENSE": (fill(LONGEST_TEMPLATES["MIT"]), "MIT", "LICENSE"),
        "a/b/c/deep.py": ("pass", "MIT", "LICENSE"),
        "lib/COPYING.txt": (
            fill(LONGEST_TEMPLATES["BSD-3-Clause"]),
            "BSD-3-Clause",
            "lib/COPYING.txt",
        ),
        "lib/LICENSE-ISC": ("ISC License", "ISC", "lib/LICENSE-ISC"),
        "lib/x/license.py": ("mit", "BSD-3-Clause", "lib/COPYING.txt"),
        "lib/gnu.py": (header("GPL-2.0"), "GPL-2.0", "lib/gnu.py"),
        "lib/two.py": (header("BSD-2-Clause"), "BSD-2-Clause", "lib/two.py"),
        "library/beside.py": ("the license of the work", "MIT", "LICENSE"),
        "tag.c": (
            "/* SPDX-License-Identifier: LGPL-2.1 */\nint x;",
            "LGPL-2.1",
            "tag.c",
        ),
        "end.md": (
            f"{generate_text(1, 100_000)}\nLicensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "end.md",
        ),
        "own/Licence.md": ("Ask us first.", "NOASSERTION", "own/Licence.md"),
        "own/code.py": ("pass", "NOASSERTION", "own/Licence.md"),
        None: ("pass", None, None),
    }
    tree |= {
        f"odd/{n}": (text, "MIT", "LICENSE") for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    tree |= {
        f"hot/{n}": (header("Apache-2.0"), "Apache-2.0", f"hot/{n}") for n in range(100)
    }
    paths = [*enumerate(tree), (0, "LICENSE"), (None, "tag.c")]
    licenses_df = scan_licenses(
        files(spark, [(n, path, tree[path][0]) for n, path in paths])
    )
    expected = [(n, path, *tree[path][1:]) for n, path in paths]
    assert_same_rows(tuples(licenses_df.drop("similarity")), expected)


def test_similarity_matches_dense_vector_cosine(spark):
    rng = random.Random(0)
    words = generate_text(0, 30).split()
    templates = {f"L{n}": rng.choices(words[:24], k=25) for n in range(5)}
    texts = [
        rng.sample(templates[f"L{n % 5}"], rng.randint(5, 25))
        + rng.choices(words, k=n % 20)
        for n in range(150)
    ]
    doc_freq = Counter(term for terms in templates.values() for term in set(terms))

    def compute_tfidf(terms: list[str]) -> list[float]:
        weights = [
            sqrt(terms.count(word)) * log1p(5 / (doc_freq[word] or 1)) for word in words
        ]
        return [weight / sqrt(sum(w**2 for w in weights)) for weight in weights]

    def find_best_match(terms: list[str]) -> tuple:
        cosine, name = max(
            (
                sum(
                    a * b for a, b in zip(compute_tfidf(terms), compute_tfidf(template))
                ),
                name,
            )
            for name, template in templates.items()
        )
        return (name, round(cosine, 9)) if cosine >= 0.75 else (None, None)

    template_rows = [(name, " ".join(terms)) for name, terms in templates.items()]
    licenses_df = scan_licenses(
        files(
            spark, [(n, f"{n}.txt", " ".join(terms)) for n, terms in enumerate(texts)]
        ),
        create_df(
            spark,
            "license string, text string",
            [*template_rows, template_rows[0], (None, "x"), ("L1", None)],
        ),
    )
    expected = [(n, *find_best_match(terms)) for n, terms in enumerate(texts)]
    assert 10 < sum(name is None for _, name, _ in expected) < 140
    assert_same_rows(
        tuples(licenses_df.select("doc_id", "license", "similarity")), expected
    )


def test_handles_empty_files_or_templates(spark):
    empty_templates_df = create_df(spark, "license string, text string", [])
    licenses_df = scan_licenses(
        files(spark, [(1, "a", "MIT License")]), empty_templates_df
    )
    assert tuples(licenses_df) == [(1, "a", None, None, None)]
    assert scan_licenses(files(spark, [])).isEmpty()
