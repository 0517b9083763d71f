import math

import numpy as np
import pytest

from rollcall.llm import queries, sql
from rollcall.llm.vector_search import (
    Approximations,
    VectorIndex,
    quantize_embeddings,
    refine_candidates,
    top_k_inner_product,
)
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    assert_matches_sql,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.samples import make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in dict(vectors).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        sql.NEAREST_VECTORS,
        sample_dir,
        "embeddings",
    )


@pytest.mark.parametrize("bits, block_components", [(5, 2**19), (1, 600)])
def test_edge_case_vectors_match_brute_force_regardless_of_quantization_and_block_size(
    spark, bits, block_components
):
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(size=(90, 6)).tolist(),
        *[[1.0] * 6] * 40,
        [0.0] * 6,
        [],
        [2.0, -0.001],
        [0.5] * 9,
    ]
    # The score differences between these vectors are too small to resolve in double precision.
    vectors += [[8e6, 0.0, 1.0], [8e6, 0.0, 1.004], [8e6, 0.0, 0.004]]
    valid_rows = [*enumerate(vectors), (7, vectors[7])]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan] * 6,
        [math.inf, 0.0],
        [-math.inf],
        [1e30],
    ]
    invalid_rows = [(None, [9.0] * 6), *enumerate(invalid_vectors, 1000)]
    quantized_df = quantize_embeddings(
        with_conflicting_columns(
            make_df(spark, EMBEDDING_SCHEMA, valid_rows + invalid_rows)
        )
    )
    result_df = top_k_inner_product(
        with_conflicting_columns(quantized_df), quantized_df, 5, bits, block_components
    )
    assert sorted_rows(result_df) == brute_force(valid_rows, 5)
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_k(spark, n):
    rows = [(vec_id, [vec_id - 1.5]) for vec_id in range(n)]
    quantized_df = quantize_embeddings(make_df(spark, EMBEDDING_SCHEMA, rows))
    assert sorted_rows(top_k_inner_product(quantized_df, quantized_df)) == brute_force(
        rows, 5
    )


def test_persisted_index_is_exact_with_small_tasks_hub_vector_and_near_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    near_duplicates = rng.normal(size=4) + rng.normal(scale=0.01, size=(50, 4))
    vectors = [
        *rng.normal(size=(100, 4)).tolist(),
        *near_duplicates.tolist(),
        [500.0] * 4,
        [0.5],
        [],
    ]
    rows = [*enumerate(vectors), (2**63 - 1, [0.5, -0.5]), (-(2**63), [-128.0, 128.0])]
    quantized_df = quantize_embeddings(make_df(spark, EMBEDDING_SCHEMA, rows))
    index_dir = str(tmp_path / "index")
    VectorIndex(spark, index_dir).build(quantized_df, bits=3, block_components=200)
    reopened_index = VectorIndex(
        spark, index_dir, group_components=500, blocks_per_shelf=2
    )
    for k in (1, 20):
        assert sorted_rows(reopened_index.search(quantized_df, k)) == brute_force(
            rows, k
        )


def test_scan_skips_exact_vectors_and_prunes_most_blocks(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(6400, 16)).tolist()))
    quantized_df = quantize_embeddings(make_df(spark, EMBEDDING_SCHEMA, rows))
    n_blocks, n_queries = 50, 20
    index = VectorIndex(spark, str(tmp_path / "index")).build(
        quantized_df, block_components=6400 * 16 // n_blocks
    )
    scan_df = index.scan(quantized_df.filter(quantized_df["vec_id"] < n_queries), k=1)
    assert not any(
        keyword in get_executed_plan(scan_df)
        for keyword in ("exact#", "Join", "Cartesian", "Broadcast")
    )
    assert n_queries <= index.visits(scan_df, k=1).count() < n_queries * n_blocks / 5


def test_distance_bounds_hold_and_avoid_most_exact_reads():
    vectors = np.random.default_rng(4).normal(0, 32, (8000, 64)).astype(np.int64)
    centres, half_widths = Approximations.of(vectors, bits=5).boxes()
    for query in vectors[:20]:
        estimates = -centres @ query
        error_bounds = half_widths @ np.abs(query)
        distances = -vectors @ query
        assert (np.abs(distances - estimates) <= error_bounds).all()
        cutoff = np.sort(estimates + error_bounds)[4]
        ids, _, n_read = refine_candidates(
            query,
            vectors,
            np.arange(len(vectors)),
            estimates - error_bounds,
            cutoff,
            k=5,
        )
        assert ids.tolist() == np.argsort(distances, kind="stable")[:5].tolist()
        assert n_read < len(vectors) / 20
