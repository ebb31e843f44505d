"""Test graph and market basket queries against brute-force results and known synthetic patterns."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    read_table,
    tuples,
    write_warehouse,
)
from wardledger.models.suggestions import (
    SCORE_SMOOTHING,
    build_baskets_with_peer_groups,
    missing_procedure_suggestions,
)
from wardledger.networks.procedures import procedure_bundles
from wardledger.networks.providers import provider_communities, provider_handoff_rank
from wardledger.operators.graphs import (
    ConvergenceError,
    connected_components,
    page_rank,
    find_tree_roots,
)
from wardledger.sources.warehouse import open_warehouse


def is_real(key: int | None) -> bool:
    return key is not None and key > 0


def distinct_charges(folder: str) -> list[dict]:
    rows_by_key = {
        row["transaction_key"]: row
        for row in read_table(folder, "billing_transactions")
    }
    return [row for row in rows_by_key.values() if row["transaction_type"] == "Charge"]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, at_scale):
    chain = random.Random(0).sample(range(1_000, 1_200), 200)
    star = [(leaf, 5_000) for leaf in range(2_000, 2_300)]
    edges = [*pairwise(chain), *star, (-3, 0), (0, 7), (7, -3), (7, -3), (9, 9)]
    expected = [(node, 1_000, 200) for node in chain] + [
        (leaf, 2_000, 301) for leaf, _ in star
    ]
    expected += [(5_000, 2_000, 301), (-3, -3, 3), (0, -3, 3), (7, -3, 3)]
    assert_same_rows(
        tuples(connected_components(create_df(spark, "a long, b long", edges))),
        expected,
    )


def test_find_tree_roots_handles_deep_chain_and_high_fan_out(spark, at_scale):
    edges = [(n, n - 1) for n in range(1, 130)] + [(n, 3) for n in range(1_000, 1_200)]
    expected = [(n, 0, n) for n in range(1, 130)] + [
        (n, 0, 4) for n in range(1_000, 1_200)
    ]
    assert_same_rows(
        tuples(find_tree_roots(create_df(spark, "node long, parent long", edges))),
        expected,
    )


def reference_page_rank(weights: Counter, iterations: int) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = {*out_weights, *in_weights}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, in_weights[node], out_weights[node], scores[node]) for node in nodes]


def test_handoff_rank_matches_reference_page_rank(spark, messy):
    encounters = {row["encounter_key"]: row for row in read_table(messy, "encounters")}
    handoffs = {
        (
            key,
            encounters[key]["provider_durable_key"],
            row["service_provider_durable_key"],
        )
        for row in distinct_charges(messy)
        if (key := row["encounter_key"]) in encounters
    }
    weights = Counter(
        (a, b) for key, a, b in handoffs if all(map(is_real, (key, a, b))) and a != b
    )
    assert_same_rows(
        tuples(provider_handoff_rank(spark, messy)), reference_page_rank(weights, 20)
    )


@pytest.mark.parametrize(
    "weights",
    [
        Counter({(1, 2): 3, (2, 1): 1, (2, 3): 2, (3, 1): 1}),
        Counter(
            {(1, n): n for n in range(2, 120)} | {(n, 1): 1 for n in range(100, 200)}
        ),
    ],
    ids=["without sinks", "around a hub"],
)
def test_page_rank_matches_reference_on_large_scale_code_paths(
    spark, at_scale, weights
):
    edges_df = create_df(
        spark, "a long, b long, w long", [(*pair, w) for pair, w in weights.items()]
    )
    assert_same_rows(tuples(page_rank(edges_df, 6)), reference_page_rank(weights, 6))


def write_contact_warehouse(folder, contacts: list[tuple]) -> str:
    encounters = [
        {
            "encounter_key": n,
            "patient_durable_key": patient,
            "provider_durable_key": provider,
            "row_count": 1,
        }
        for n, (patient, provider) in enumerate(contacts, 1)
    ]
    return write_warehouse(folder, {"encounters": encounters})


def test_provider_pairs_and_stars_form_communities(spark, tmp_path):
    pairs = [(1, 2), (3, 4), (5, 6), (10, 11), (10, 12), (10, 13)]
    contacts = [
        (100 * pair[1] + n, provider)
        for pair in pairs
        for n in range(40)
        for provider in pair
    ]
    folder = write_contact_warehouse(tmp_path, contacts)
    communities = {
        row[0]: row.community_key
        for row in provider_communities(spark, folder).collect()
    }
    assert communities == {provider: pair[0] for pair in pairs for provider in pair}
    with pytest.raises(ConvergenceError):
        provider_communities(spark, folder, max_steps=1)


def test_known_communities_are_detected_despite_hub_provider(spark, tmp_path, at_scale):
    rng, contacts = random.Random(0), []
    teams = [range(start, start + 6) for start in range(10, 90, 10)]
    for patient in range(1, 641):
        providers = rng.sample(teams[patient % len(teams)], 3)
        providers += [1] * (patient % 3 == 0) + [rng.choice(rng.choice(teams))] * (
            patient % 7 == 0
        )
        contacts += [(patient, provider) for provider in providers]
    contacts += [(700, provider) for team in teams for provider in team]
    contacts += [(701, 99), (701, 99), (None, 98), (-1, 97), (702, None), (702, -1)]
    communities_df = provider_communities(
        spark, write_contact_warehouse(tmp_path, contacts)
    )
    rows = {row.provider_durable_key: row for row in communities_df.collect()}
    assert set(rows) == {1, 99, *(provider for team in teams for provider in team)}
    keys = [{rows[provider].community_key for provider in team} for team in teams]
    assert all(len(team_keys) == 1 for team_keys in keys) and len(
        set.union(*keys)
    ) == len(teams)
    assert rows[99][1:] == (99, 1, 1, 0, 0, None)
    assert rows[10].team_share > 0.8 > 0.3 > rows[1].team_share


def test_provider_communities_have_high_modularity(spark, sample):
    rows = provider_communities(spark, sample).collect()
    assert all((row.team_patients > 0) == (row.community_size > 1) for row in rows)
    labels = {row[0]: row.community_key for row in rows}
    providers_by_patient = defaultdict(set)
    for row in read_table(sample, "encounters"):
        if (
            is_real(row["patient_durable_key"])
            and row["provider_durable_key"] in labels
        ):
            providers_by_patient[row["patient_durable_key"]].add(
                row["provider_durable_key"]
            )
    edges = [
        (labels[a], labels[b])
        for group in providers_by_patient.values()
        for a, b in combinations(group, 2)
    ]
    degrees = Counter(label for edge in edges for label in edge)
    expected_fraction = sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )
    assert sum(a == b for a, b in edges) / len(edges) - expected_fraction > 0.4


def brute_force_itemsets(folder: str) -> list[tuple]:
    quantities = defaultdict(Counter)
    for row in distinct_charges(folder):
        basket_key = (
            row["encounter_key"],
            row["patient_durable_key"],
            row["service_date_key"],
        )
        if all(map(is_real, basket_key)) and row["procedure_code"] is not None:
            quantities[basket_key][row["procedure_code"]] += row["quantity"] or 0
    baskets = [sorted(+codes) for codes in quantities.values() if +codes]
    counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    return [
        (*itemset, *[None] * (4 - len(itemset)), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 5 and count * 1_000 >= len(baskets)
    ]


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_procedure_bundles_match_brute_force_itemsets(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    expected = brute_force_itemsets(folder)
    assert any(bundle[3] is not None for bundle in expected)
    assert_same_rows(tuples(procedure_bundles(spark, folder)), expected)


def write_basket_warehouse(
    folder, baskets: dict[int, list[tuple[str | None, int]]]
) -> str:
    line_items = [
        (encounter, *item) for encounter, basket in baskets.items() for item in basket
    ]
    defaults = {
        "patient_durable_key": 1,
        "service_date_key": 1,
        "transaction_type": "Charge",
    }
    ledger = [
        {
            **defaults,
            "transaction_key": n,
            "encounter_key": e,
            "procedure_code": c,
            "quantity": q,
        }
        for n, (e, c, q) in enumerate(line_items)
    ]
    # Baskets that begin with the same code share a visit type.
    encounters = [
        {"encounter_key": key, "visit_type": baskets[key][0][0]} for key in baskets
    ]
    return write_warehouse(
        folder, {"billing_transactions": ledger * 2, "encounters": encounters}
    )


def test_itemset_size_is_capped_for_large_identical_baskets(spark, tmp_path):
    basket = [(f"C{n:02}", 1) for n in range(32)]
    folder = write_basket_warehouse(tmp_path, dict.fromkeys(range(1, 6), basket))
    assert procedure_bundles(spark, folder).count() == 496 + 4_960 + 35_960


def test_missing_bundle_procedure_is_suggested_unless_reversed(spark, tmp_path):
    baskets = dict.fromkeys(range(1, 19), [("A", 1), ("B", 1), ("C", 1)])
    baskets[20] = [("A", 1), ("B", 2), (None, 1)]
    baskets[21] = [("A", 1), ("B", 1), ("C", 1), ("C", -1)]
    baskets[22] = [("rare", 1)]
    [row] = missing_procedure_suggestions(
        spark, write_basket_warehouse(tmp_path, baskets)
    ).collect()
    assert (row.encounter_key, row.suggested_code, row.suggestion_rank) == (20, "C", 1)
    # The basket is in three peer groups of 20: by setting, by one sampled code and by both codes.
    assert row.score == pytest.approx(3 * (18 / 21) / (3 * (19 / 21) + 0.5))
    assert row.similar_encounters == 19


def test_suggestion_scores_match_smoothed_peer_group_means(spark, sample):
    baskets = build_baskets_with_peer_groups(open_warehouse(spark, sample)).collect()
    sizes, counts = Counter(), defaultdict(Counter)
    for basket in baskets:
        for group in basket.groups:
            sizes[group] += 1
            counts[group].update(basket.codes)
    expected = {}
    for basket in baskets:
        weight = (
            sum((sizes[group] - 1) / (sizes[group] + 1) for group in basket.groups)
            + SCORE_SMOOTHING
        )
        scores = Counter()
        for group in basket.groups:
            scores.update(
                {c: n / (sizes[group] + 1) / weight for c, n in counts[group].items()}
            )
        for code in set(scores) - {*basket.codes, *basket.withdrawn}:
            if round(scores[code], 6) >= 0.1:
                expected[basket.encounter_key, basket.patient_durable_key, code] = (
                    scores[code]
                )
    actual = tuples(missing_procedure_suggestions(spark, sample, top=1_000))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-6)


def test_suggestions_recover_held_out_charges(spark, sample, tmp_path):
    charges = distinct_charges(sample)
    codes = defaultdict(set)
    for row in charges:
        if is_real(row["encounter_key"]) and row["procedure_code"] is not None:
            codes[row["encounter_key"]].add(row["procedure_code"])
    rng = random.Random(0)
    sampled_keys = rng.sample(
        sorted(key for key in codes if 3 <= len(codes[key]) <= 8), 150
    )
    held_out = {(key, rng.choice(sorted(codes[key]))) for key in sampled_keys}
    tables = {
        "encounters": read_table(sample, "encounters"),
        "billing_transactions": [
            row
            for row in charges
            if (row["encounter_key"], row["procedure_code"]) not in held_out
        ],
    }
    suggestions_df = missing_procedure_suggestions(
        spark, write_warehouse(tmp_path, tables)
    )
    recovered = held_out & set(
        tuples(suggestions_df.select("encounter_key", "suggested_code"))
    )
    top_codes = dict(
        Counter(code for group in codes.values() for code in group).most_common(3)
    )
    baseline_hits = [code for _, code in held_out if code in top_codes]
    assert len(recovered) > 0.25 * len(held_out) and len(recovered) > 3 * len(
        baseline_hits
    )
