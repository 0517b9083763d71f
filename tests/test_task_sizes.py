"""Tasks stay small and steps few as tables grow. All rows are made up."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rollcall.session
from rollcall.models import positions
from rollcall.operators import gold, similarity
from rollcall.operators.tiles import TileSize
from rollcall.queries import clubs, members, modelling
from rollcall.queries.sql import build_statement
from rollcall.record import VotingRecord
from rollcall.schemas import BALLOT_KEY, INPUT_SCHEMAS
from rollcall.sources.inputs import read_input
from rollcall.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import make_df, make_voting_record
from tests.stopping import get_parquet_mtimes
from tests.test_physical_plans import get_physical_plan
from tests.test_scaling import get_max_stage_task_count


@pytest.mark.parametrize(
    "size", [TileSize(), TileSize(members=3, rows=20)], ids=["one tile", "many tiles"]
)
def test_product_rows_hold_the_whole_symmetric_matrix(spark, size):
    signs = np.random.default_rng(0).choice([-1, 1], (7, 12))
    ballots = [
        (1, 1, j, 40 * i, "A", "YES" if sign > 0 else "NO")
        for (i, j), sign in np.ndenumerate(signs)
    ]
    rows = similarity.compute_product_rows(
        make_voting_record(spark, ballots).choices, size=size
    )
    expected = [
        (40 * i, 12, 40 * j, int(product))
        for (i, j), product in np.ndenumerate(signs @ signs.T)
    ]
    assert_same_rows(
        rows.select("mp_id", "squared_length", F.inline("cells")), expected
    )


def test_the_products_of_a_small_term_need_no_shuffle_to_become_rows(spark, odd_dir):
    rows = positions.dot_products(VotingRecord.open(spark, odd_dir).choices, ["term"])
    assert "cells" in rows.columns
    assert (
        "Exchange" not in get_physical_plan(rows).partition("FlatMapGroupsInArrow")[0]
    )


@pytest.fixture
def untuned(spark):
    """A session that says nothing about the size of splits or of shuffle partitions."""
    session = spark.newSession()
    for name in (
        "files.maxPartitionBytes",
        "files.openCostInBytes",
        "adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.unset(f"spark.sql.{name}")
    return session


def test_a_large_file_of_ballots_is_split_finely_unless_the_session_says_otherwise(
    untuned, tmp_path
):
    keys = pa.table(dict.fromkeys(BALLOT_KEY, np.arange(2**21)))
    pq.write_table(
        keys,
        tmp_path / "ballots.parquet",
        2**16,
        use_dictionary=False,
        compression="none",
    )
    settings = untuned.conf.getAll
    ballots = read_input(untuned, str(tmp_path), "ballots")
    assert ballots.sparkSession is untuned and untuned.conf.getAll == settings
    sizes = [
        row["count"]
        for row in ballots.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(keys) and max(sizes) <= len(keys) / 8

    untuned.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert read_input(untuned, str(tmp_path), "ballots").rdd.getNumPartitions() == 4


@pytest.fixture
def split_dir(odd_dir, monkeypatch) -> str:
    """Input tables whose ballots and voting files each count as enough for 24 splits."""
    n_bytes = min(
        Path(odd_dir, f"{name}.parquet").stat().st_size
        for name in ("ballots", "voting_files")
    )
    monkeypatch.setitem(
        rollcall.session.SMALL_SPLIT_SETTINGS,
        "spark.sql.files.maxPartitionBytes",
        str(n_bytes // 24),
    )
    return odd_dir


def assert_parallel_and_correct(spark, query, data_dir: str) -> None:
    def compare() -> None:
        assert_matches_sql(
            query(spark, data_dir), build_statement(query.__name__), data_dir
        )

    assert get_max_stage_task_count(spark, compare) >= 24


def test_club_transfers_pack_their_ballots_in_small_splits(untuned, split_dir):
    assert_parallel_and_correct(untuned, clubs.club_transfers, split_dir)


def test_the_return_forecast_is_the_same_from_small_splits(spark, untuned, split_dir):
    rows = []
    assert (
        get_max_stage_task_count(
            untuned,
            lambda: rows.extend(modelling.predict_return(untuned, split_dir).collect()),
        )
        >= 24
    )
    assert_same_rows(
        modelling.predict_return(spark, split_dir), [tuple(row) for row in rows]
    )


def test_loyalty_by_background_packs_its_ballots_in_small_splits(untuned, split_dir):
    assert_parallel_and_correct(untuned, members.loyalty_by_background, split_dir)


def test_careers_pack_their_ballots_in_small_splits(untuned, split_dir):
    assert_parallel_and_correct(untuned, members.person_careers, split_dir)


def test_the_small_files_of_many_terms_share_their_tasks(untuned, tmp_path):
    table = Table(untuned, str(tmp_path), INPUT_SCHEMAS["ballots"])
    table.overwrite(
        make_df(
            untuned, "ballots", [(term, 1, 1, 1, "A", "YES") for term in range(200)]
        )
    )
    assert (
        table.read().rdd.getNumPartitions()
        <= untuned.sparkContext.defaultParallelism + 1
    )
    assert table.read().count() == 200


@pytest.fixture
def many_shares(monkeypatch) -> None:
    """Let a few kilobytes count as enough for twelve tasks."""
    monkeypatch.setattr("rollcall.sources.layout.INPUT_BYTES_PER_TASK", 100)
    monkeypatch.setattr("rollcall.sources.layout._MAX_TASKS", 12)


def test_stored_tables_keep_value_ranges_for_keys_but_not_for_texts(spark, tmp_path):
    table = Table(spark, str(tmp_path), INPUT_SCHEMAS["ballots"])
    table.overwrite(
        make_df(spark, "ballots", [(1, 1, 1, 1, "A", "YES"), (1, 1, 1, 2, None, "NO")])
    )
    (file,) = get_parquet_mtimes(tmp_path)
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    ranged = [
        column["path_in_schema"]
        for column in columns
        if (column["statistics"] or {}).get("has_min_max")
    ]
    assert ranged == ["sitting", "vote_id", "mp_id"]
    for condition in ("club = 'A'", "club IS NULL", "club IS NOT NULL", "vote < 'YES'"):
        assert table.read().filter(condition).count() == 1


def test_agreements_are_summed_by_person_in_more_tasks_as_ballots_grow(
    untuned, odd_dir, many_shares
):
    assert (
        VotingRecord.open(untuned, odd_dir).mp_vs_all_parties.rdd.getNumPartitions()
        == 12
    )


def test_a_merge_lists_its_table_once(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), INPUT_SCHEMAS["ballots"])
    scans = []
    scan = Table._scan
    table.overwrite(
        make_df(spark, "ballots", [(term, 1, 1, 1, "A", "YES") for term in range(3)])
    )
    monkeypatch.setattr(Table, "_scan", lambda *args: scans.append(args) or scan(*args))
    new = [(1, 1, 1, 1, "A", "NO"), (3, 1, 1, 1, "A", "NO")]
    table.merge(
        make_df(spark, "ballots", new),
        make_df(spark, "term bigint", [(1,), (2,), (3,)]),
    )
    assert len(scans) == 1
    assert_same_rows(table.read(), [(0, 1, 1, 1, "A", "YES"), *new])
