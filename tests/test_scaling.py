"""Test that workloads scale with the number of terms, files and ballots. All rows and documents are synthetic."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollcall.plans import landing
from rollcall.queries import members, streams
from rollcall.queries.sql import build_statement
from rollcall.schemas import INPUT_SCHEMAS
from rollcall.sources.raw import Delivery
from rollcall.sources.tables import BucketedTable, Table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import (
    make_electronic_headers,
    make_files_df,
    make_df,
    write_inputs,
    write_raw,
)
from tests.stopping import get_parquet_mtimes


@pytest.fixture
def session(spark):
    """Return a session with Spark's defaults for file listing and shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1m")
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    return session


@pytest.fixture
def large_dir(odd_dir, monkeypatch) -> str:
    """Return the input directory, lowering the bytes per task so that its ballots need twelve tasks."""
    bytes_per_task = Path(odd_dir, "ballots.parquet").stat().st_size // 12
    monkeypatch.setattr(
        "rollcall.sources.layout.INPUT_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    return odd_dir


def get_max_stage_task_count(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest task count among its stages."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    # A long-running session evicts skipped stages first; they ran no tasks, so they can be ignored.
    return max(
        stage.numTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage is not None
    )


def test_table_writes_one_file_per_term_and_bounds_listing_tasks(session, tmp_path):
    table = Table(session, str(tmp_path), INPUT_SCHEMAS["ballots"])
    table.overwrite(
        make_df(session, "ballots", [(term, 1, 1, 1, "A", "YES") for term in range(40)])
    )
    assert (
        get_max_stage_task_count(session, table.read)
        <= session.sparkContext.defaultParallelism
    )
    assert len(list(tmp_path.glob("term=*/*"))) == table.read().count() == 40


def test_corrupt_parquet_page_raises_checksum_error(spark, tmp_path):
    table = Table(spark, str(tmp_path), INPUT_SCHEMAS["ballots"])
    table.overwrite(make_df(spark, "ballots", [(1, 1, 1, 1, "Greens", "YES")]))
    (file,) = map(Path, get_parquet_mtimes(tmp_path))
    # Simulate corruption by changing a single byte.
    file.write_bytes(file.read_bytes().replace(b"Greens", b"Greeks", 1))
    with pytest.raises(Exception, match="(?i)checksum"):
        table.read().collect()


def test_small_raw_files_are_packed_into_few_tasks(session, tmp_path):
    raw_dir = write_raw(
        tmp_path, {f"votings/{number}/voting.json": "{}" for number in range(100)}
    )
    cores = session.sparkContext.defaultParallelism
    assert (
        get_max_stage_task_count(
            session, lambda: Delivery.from_folder(session, raw_dir)
        )
        <= cores
    )
    files = Delivery.from_folder(session, raw_dir).voting_files
    assert files.rdd.getNumPartitions() <= 2 * cores
    assert files.count() == 100


def test_completeness_stream_writes_fewer_files_than_terms(spark, tmp_path):
    ballots = [(term, 1, 1, 1, "A", "YES") for term in range(300)]
    input_dir = write_inputs(
        tmp_path / "inputs", ballots=ballots, votings=make_electronic_headers(ballots)
    )
    result_df = streams.stream_complete_votings(
        spark, input_dir, str(tmp_path / "live")
    )
    assert_matches_sql(result_df, build_statement("stream_complete_votings"), input_dir)
    assert all(
        len(get_parquet_mtimes(tmp_path / "live" / name)) <= 256
        for name in ("table", "ledger")
    )


@pytest.mark.parametrize("by_term", [False, True])
def test_bucketed_table_update_preserves_existing_layout(spark, tmp_path, by_term):
    old_rows, new_rows = (
        [(term, 1, 1, 1, "A", vote) for term in range(4)] for vote in ("YES", "NO")
    )
    table_args = spark, str(tmp_path), INPUT_SCHEMAS["ballots"]
    (
        Table(*table_args, by_stretch=True)
        if by_term
        else BucketedTable.open(*table_args)
    ).overwrite(make_df(spark, "ballots", old_rows))
    table = BucketedTable.open(*table_args)
    table.overwrite(make_df(spark, "ballots", new_rows[:2]), terms=[1, 2])
    assert_same_rows(table.read(), [old_rows[0], new_rows[1], old_rows[3]])
    assert (tmp_path / "term=1").exists() == by_term


def test_udf_receives_documents_in_small_arrow_batches(session, tmp_path, monkeypatch):
    @F.arrow_udf("string")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([str(texts.nbytes)] * len(texts))

    monkeypatch.setattr(
        "rollcall.operators.inspection.field_source",
        lambda text, name: get_batch_bytes(text),
    )
    texts = {str(number): '{"votes": []}' + " " * 100_000 for number in range(50)}
    ballot_arrays = landing.extract_ballot_arrays(
        make_files_df(session, texts).coalesce(1), str(tmp_path)
    )
    batch_sizes = [int(row.votes_json) for row in ballot_arrays.collect()]
    assert len(batch_sizes) == 50 and max(batch_sizes) < 2 * 2**20
