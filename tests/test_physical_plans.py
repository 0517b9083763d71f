"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.models import forecasts
from rollcall.operators import documents, participation, silver
from rollcall.operators.packing import (
    count_set_bits,
    repartition_by_voting_range,
    pack_bitmaps,
    unpack_bitmaps,
)
from rollcall.operators.skew import join_aggregate
from rollcall.queries.catalog import QUERIES
from rollcall.record import VotingRecord
from rollcall.schemas import BALLOT_KEY, GOLD_SCHEMAS, INPUT_SCHEMAS
from rollcall.sources.inputs import read_input
from rollcall.sources.layout import cluster_by_term
from rollcall.sources.tables import Table
from tests.samples import make_voting_record


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and low AQE thresholds, to simulate large tables."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def hot_term(cluster) -> DataFrame:
    """Return a skewed DataFrame in which term 0 accounts for a third of the rows."""
    term = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return cluster.range(0, 90_000, numPartitions=8).select(
        term.alias("term"), F.col("id").alias("sitting")
    )


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_gold_plans_avoid_python_udfs_cartesian_products_and_forced_broadcasts(
    cluster, odd_dir, name
):
    plan = get_physical_plan(getattr(VotingRecord.open(cluster, odd_dir), name))
    assert not re.search("Python|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize("name", [*GOLD_SCHEMAS, "pairs"])
def test_ballots_are_scanned_once(cluster, odd_dir, name):
    df = getattr(VotingRecord.open(cluster, odd_dir), name)
    df.collect()
    assert get_physical_plan(df).count("ballots.parquet") == 1


def test_votings_scan_uses_predicate_pushdown_and_column_pruning(cluster, odd_dir):
    plan = get_physical_plan(VotingRecord.open(cluster, odd_dir).party_lines)
    assert "EqualTo(kind,ELECTRONIC)" in plan
    assert "struct<term:bigint,sitting:bigint,vote_id:bigint,kind:string>" in plan


def test_loyalty_facts_need_no_shuffle_or_sort_after_unpacking(cluster, odd_dir):
    plan = get_physical_plan(
        VotingRecord.open(cluster, odd_dir).loyalty_facts.sortWithinPartitions("term")
    )
    assert not re.search(r"Exchange|Sort \[", plan[: plan.index("bit_get")])


def test_gold_plans_have_bounded_shuffle_count(cluster, odd_dir):
    record = VotingRecord.open(cluster, odd_dir)
    for df in (record.loyalty_facts, record.mp_vs_all_parties):
        assert get_physical_plan(df).count("Exchange") <= 10
    assert get_physical_plan(record.mp_vs_all_parties).count("dense_rank") == 1


def test_loyalty_facts_for_large_sitting_span_multiple_partitions(cluster):
    ballots = [
        (1, 1, vote_id, mp_id, "A", "YES")
        for vote_id in range(6000)
        for mp_id in range(3)
    ]
    partition_sizes = (
        make_voting_record(cluster, ballots)
        .loyalty_facts.groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < len(ballots) / 3


def test_attendance_joins_roster_after_aggregation(cluster, odd_dir):
    record = VotingRecord.open(cluster, odd_dir)
    plan = get_physical_plan(
        participation.compute_attendance(record.ballots, record.mps)
    )
    assert plan.rindex("Join") < plan.index("HashAggregate")


def test_files_are_parsed_once_and_partially_deduplicated_before_shuffle(
    cluster, odd_dir
):
    accepted = documents.get_latest_valid_files(
        documents.parse_votings(read_input(cluster, odd_dir, "voting_files"))
    )
    plan = get_physical_plan(silver.build_votes(silver.extract_ballots(accepted)))
    assert plan.count("parseJson") == 1
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_term_filter_uses_partition_pruning(cluster, odd_dir, tmp_path):
    table = Table(cluster, str(tmp_path), INPUT_SCHEMAS["ballots"])
    table.overwrite(read_input(cluster, odd_dir, "ballots"))
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^]]*term#\d+L IN",
        get_physical_plan(table.read(terms=[2])),
    )


def test_join_aggregate_uses_skew_join_for_hot_key(hot_term):
    joined = join_aggregate(hot_term, hot_term.groupBy("term").count(), ["term"])
    assert len(joined.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined)


def test_cluster_by_term_splits_skewed_term_across_partitions(hot_term):
    partition_sizes = cluster_by_term(hot_term).groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 9_000


@pytest.mark.parametrize("long_key", ["sitting", "vote_id", "mp_id"])
def test_voting_range_bucket_size_is_bounded_for_any_high_cardinality_key(
    cluster, long_key
):
    ballots = cluster.range(100_000).select(
        [(F.col("id") * int(name == long_key)).alias(name) for name in BALLOT_KEY]
    )
    bucket_sizes = (
        repartition_by_voting_range(pack_bitmaps(ballots))
        .groupBy("neighbourhood")
        .agg(count_set_bits().alias("n_ballots"))
    )
    assert bucket_sizes.agg(F.max("n_ballots")).first()[0] <= 4096


def test_join_or_filter_on_unpacked_ids_does_not_repeat_bitmap_decoding(
    cluster, odd_dir
):
    ballots = unpack_bitmaps(pack_bitmaps(read_input(cluster, odd_dir, "ballots")))
    joined = ballots.join(read_input(cluster, odd_dir, "members"), ["term", "mp_id"])
    for df in (joined, ballots.filter("mp_id % 5 = 0")):
        assert get_physical_plan(df).count("bit_count") == get_physical_plan(
            ballots
        ).count("bit_count")


@pytest.mark.parametrize(
    "name", ["ideal_point_drift", "loyalty_by_background", "person_careers"]
)
def test_member_aggregations_do_not_decode_bitmaps_in_filters(cluster, odd_dir, name):
    assert not re.search(
        r"Filter .*bit_count\(shiftleft",
        get_physical_plan(QUERIES[name](cluster, odd_dir)),
    )


def test_member_features_do_not_decode_bitmaps_in_filters(
    cluster, odd_dir, monkeypatch
):
    plans = []
    original_materialize = forecasts.materialize
    monkeypatch.setattr(
        forecasts,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    record = VotingRecord.open(cluster, odd_dir)
    forecasts.predict_return(record.mps, record.ballots)
    assert any("bit_count(shiftleft" in plan for plan in plans)
    assert not any(re.search(r"Filter .*bit_count\(shiftleft", plan) for plan in plans)
