"""Test tiled similarity computations and graph algorithms against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise

import pytest

from rollcall.operators import graphs
from rollcall.operators.similar_votings import find_similar_votings
from rollcall.operators.similarity import compute_pair_counts
from rollcall.operators.tiles import TileSize
from rollcall.queries import networks
from rollcall.record import VotingRecord
from tests.comparing import (
    assert_same_rows,
    load_cast_choices,
    sorted_rows,
    fetch_sql_rows,
)
from tests.samples import make_df, make_voting_record


def compute_reference_pagerank(
    adjacency: dict[int, list[int]], iterations: int
) -> dict[int, float]:
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = Counter()
        for node, rank in ranks.items():
            targets = adjacency[node] or list(adjacency)
            contributions.update(dict.fromkeys(targets, rank / len(targets)))
        ranks = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }
    return ranks


def assert_match_quality(matches, choices: dict) -> None:
    """Assert that matches have exact Jaccard scores of at least 0.8 and that near-best match recall is at least 90%."""
    matches_by_voting = {row[:3]: row for row in matches}
    assert len(matches_by_voting) == len(matches)
    n_matchable = n_near_best = 0
    for term, votings in choices.items():
        vote_sets = {key: set(votes.items()) for key, votes in votings.items()}
        for key, vote_set in vote_sets.items():
            scores = {
                other_key: len(vote_set & other_set) / len(vote_set | other_set)
                for other_key, other_set in vote_sets.items()
            }
            del scores[key]
            best_score = max(scores.values(), default=0)
            n_matchable += best_score >= 0.8
            if match := matches_by_voting.pop((term, *key), None):
                assert (
                    match.similarity
                    == scores[match.match_sitting, match.match_vote_id]
                    >= 0.8
                )
                n_near_best += match.similarity >= best_score - 0.05
    assert not matches_by_voting
    assert n_near_best >= 0.9 * n_matchable > 0


def test_pair_counts_are_independent_of_tile_size(spark, odd_dir):
    counts = defaultdict(Counter)
    for term, votings in load_cast_choices(odd_dir).items():
        for votes in votings.values():
            for a, b in combinations_with_replacement(sorted(votes), 2):
                pair_votes = {votes[a], votes[b]}
                counts[term, a, b].update(
                    shared=1,
                    same=len(pair_votes) == 1,
                    opposed=pair_votes == {"YES", "NO"},
                )
    expected = [
        (*pair, count["shared"], count["same"], count["opposed"])
        for pair, count in counts.items()
    ]
    choices = VotingRecord.open(spark, odd_dir).choices
    assert_same_rows(
        compute_pair_counts(choices, size=TileSize(members=5, rows=40)), expected
    )


@pytest.mark.parametrize("max_links_in_task", [0, 1000], ids=["by joins", "in a task"])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, max_links_in_task
):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = (
        [(1, a, b) for a, b in pairwise(chain)]
        + [(2, 100, leaf) for leaf in range(5, 50)]
        + [(2, 1, 1)]
    )
    duplicated_edges = make_df(spark, "term bigint, a bigint, b bigint", edges * 2)
    components = graphs.components_by_group(
        duplicated_edges, ["term"], max_links_in_task
    )
    expected = (
        [(1, node, 100) for node in chain]
        + [(2, node, 5) for node in [100, *range(5, 50)]]
        + [(2, 1, 1)]
    )
    assert_same_rows(components.select("term", "node", "component"), expected)


def test_finds_roots_of_deep_forest(spark):
    forest = [(node, node - 1 if node % 70 else None) for node in range(100)]
    roots = graphs.find_roots(make_df(spark, "node bigint, parent bigint", forest))
    assert sorted_rows(roots, "node", "root") == [
        (node, node // 70 * 70) for node in range(100)
    ]


def test_single_task_and_join_based_pagerank_match_reference(spark):
    small_graph = {1: [2], 2: []}
    large_graph = {1: [2, 3], 2: [3], 3: [1], 4: [3], 5: []}
    graphs_by_term = {1: small_graph, 2: large_graph}
    edges = [
        (term, node, target)
        for term, graph in graphs_by_term.items()
        for node in graph
        for target in graph[node] or [None]
    ]
    ranks = graphs.pagerank(
        make_df(spark, "term bigint, node bigint, target bigint", edges),
        ["term"],
        iterations=4,
        max_links_in_task=3,
    )
    expected = [
        (term, *rank)
        for term, graph in graphs_by_term.items()
        for rank in compute_reference_pagerank(graph, 4).items()
    ]
    assert_same_rows(ranks, expected)


def test_member_centrality_matches_reference(spark, odd_dir):
    graphs_by_term = {
        term: {mp_id: [] for votes in votings.values() for mp_id in votes}
        for term, votings in load_cast_choices(odd_dir).items()
    }
    in_degrees = Counter()
    for term, mp_id, _, neighbour, *_ in fetch_sql_rows("nearest_members", odd_dir):
        graphs_by_term[term][mp_id].append(neighbour)
        in_degrees[term, neighbour] += 1
    expected = [
        (term, mp_id, in_degrees[term, mp_id], rank)
        for term, graph in graphs_by_term.items()
        for mp_id, rank in compute_reference_pagerank(graph, 20).items()
    ]
    assert_same_rows(networks.member_centrality(spark, odd_dir), expected)


def test_approx_similar_votings_meet_quality_thresholds(spark, data_dir):
    assert_match_quality(
        networks.approx_similar_votings(spark, data_dir).collect(),
        load_cast_choices(data_dir),
    )


def test_similar_votings_are_independent_of_tile_size(spark, sample_dir):
    choices = VotingRecord.open(spark, sample_dir).choices
    matches = find_similar_votings(choices, tile_size=40)
    assert_match_quality(matches.collect(), load_cast_choices(sample_dir))
    assert_same_rows(matches, find_similar_votings(choices))


def test_identical_votings_each_match_a_duplicate(spark):
    ballots = [
        (1, sitting, 1, mp_id, None, "YES")
        for sitting in range(300)
        for mp_id in range(5)
    ]
    matches = find_similar_votings(
        make_voting_record(spark, [*ballots, (1, 999, 1, 1, None, "NO")]).choices,
        tile_size=16,
    ).collect()
    assert sorted(match.sitting for match in matches) == list(range(300))
    assert all(
        match.similarity == 1 and match.match_sitting != match.sitting
        for match in matches
    )
