"""Tests that explicit rules take precedence and mined rules match brute force. URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.queries import URL_RULES
from wardledger.llm.url_filter import RuleMiningConfig, classify_urls, mine_rules


def pages(spark, rows):
    return with_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def labels(spark, rows):
    return create_df(spark, "url string, verdict string", rows)


def test_longest_explicit_rule_takes_precedence(spark):
    cases = {
        "x://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "x://a.org": ("a.org", "", None, "allow"),
        "x://a.com?/de/": ("a.com", "", None, "allow"),
        "x://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "a/?to=://b.com/de/://c": ("b.com", "/de/://c", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "x:///" + "a" * 100_000: ("", "/" + "a" * 100_000, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (1, "x://example.org/en/12"), (None, "x://a.org")]
    classified_df = classify_urls(pages(spark, rows), URL_RULES, labels(spark, []))
    assert_same_rows(
        tuples(classified_df), [(n, *cases[url], None, None) for n, url in rows]
    )


def test_mined_rules_match_brute_force_counts(spark, at_scale):
    rng, examples = random.Random(0), []
    for _ in range(400):
        words = sorted(rng.sample("abcdefg", rng.randint(0, 4)))
        is_spam = ({"a", "b"} <= set(words) or "g" in words) != (rng.random() < 0.03)
        examples.append((words, "block" if is_spam else "allow"))
    rows = [
        (f"x:///{'/'.join(words)}#{n}", label)
        for n, (words, label) in enumerate(examples)
    ]
    counts = Counter(
        (tuple(f"path:{word}" for word in itemset), verdict)
        for words, label in examples
        for size in range(1, 5)
        for itemset in combinations(words, size)
        for verdict in (label, None)
    )
    confident_rules = {
        (tokens, verdict): count / counts[tokens, None]
        for (tokens, verdict), count in counts.items()
        if verdict and count >= 8 and count / counts[tokens, None] >= 0.9
    }
    expected = [
        (tokens, verdict, confidence, counts[tokens, verdict] / 400)
        for (tokens, verdict), confidence in confident_rules.items()
        if all(
            confident_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    ignored_rows = [
        (None, "block"),
        ("x:///a", None),
        ("x:///a", "maybe"),
        *[rows[0]] * 200,
    ]
    rules_df = mine_rules(
        labels(spark, [*rows, *ignored_rows]), RuleMiningConfig(min_count=8)
    ).drop("rarest")
    assert (("path:a", "path:b"), "block") in confident_rules
    assert_same_rows(
        [(tuple(tokens), *rest) for tokens, *rest in tuples(rules_df)], expected
    )


def test_mined_rule_blocks_unseen_urls_when_no_explicit_rule_matches(spark):
    verdict_by_subdomain = {
        "free-pills": "block",
        "free-books": "allow",
        "pills-facts": "allow",
    }
    domains = generate_text(0, 30).split()
    training_rows = [
        (f"x://{subdomain}.{domain}/", verdict_by_subdomain[subdomain])
        for subdomain in verdict_by_subdomain
        for domain in domains
    ]
    # Sixty tokens that always co-occur would produce 2 ** 60 itemsets.
    training_rows += [(f"x:///{generate_text(1, 60)}#{n}", "block") for n in range(10)]
    urls = [
        "x://pills.free.net/",
        "x://pills.free.org/",
        "x://free.net/",
        f"x://b/{generate_text(1, 70)}",
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), URL_RULES, labels(spark, training_rows)
    )
    verdicts = sorted(tuples(classified_df.select("page_id", "verdict", "mined_rule")))
    assert verdicts[0] == (0, "block", "host:free host:pills")
    assert verdicts[1:3] == [(1, "allow", None), (2, "allow", None)]
    assert verdicts[3][1] == "block"


def test_mines_rare_token_among_many_site_wide_tokens(spark):
    tracking_params = generate_text(2, 40).replace(" ", "&")
    training_rows = [
        (f"x://shop/de/?{tracking_params}#{n}", "block" if n else "allow")
        for n in range(20)
    ]
    training_rows += [
        (f"x://shop/en/?{tracking_params}#{n}", "allow") for n in range(30)
    ]
    rules_df = mine_rules(labels(spark, training_rows)).drop("rarest")
    assert sorted(tuples(rules_df)) == [
        (["path:de"], "block", 19 / 20, 19 / 50),
        (["path:en"], "allow", 1.0, 30 / 50),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
