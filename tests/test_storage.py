"""Test term-partitioned tables, layer status and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rollcall.record import VotingRecord
from rollcall.rules import Rules
from rollcall.schemas import BIGINT, STRING, struct_of
from rollcall.session import temporary_settings
from rollcall.sources import scratch
from rollcall.sources.layers import Layer, UnfinishedLayerError
from rollcall.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.samples import make_df
from tests.stopping import get_parquet_mtimes

SCHEMA = struct_of(term=BIGINT, sitting=BIGINT, note=STRING)
ROWS = [(1, 1, "a"), (1, 500, None), (2, 1, "c"), (-3, 1, "d")]


@pytest.fixture(params=[False, True], ids=["by term", "by stretch"])
def table(request, spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, by_stretch=request.param)
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    return table


def test_full_overwrite_drops_missing_terms_in_dynamic_overwrite_mode(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(make_df(session, SCHEMA, ROWS[:1]))
    assert_same_rows(table.read(), ROWS[:1])


def test_empty_table_is_readable(spark, table):
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.read().collect() == []
    assert table.read().schema == SCHEMA


def test_partition_overwrite_replaces_or_clears_only_requested_terms(spark, table):
    original_mtimes = get_parquet_mtimes(f"{table.path}/term=-3")
    table.overwrite(
        make_df(spark, SCHEMA, [(1, 1, "new"), (-3, 1, "not asked for")]),
        terms=[1, 2, 9],
    )
    assert_same_rows(table.read(), [(1, 1, "new"), (-3, 1, "d")])
    assert_same_rows(table.read(terms=[1, 2]), [(1, 1, "new")])
    assert get_parquet_mtimes(f"{table.path}/term=-3") == original_mtimes


def test_merge_upserts_and_deletes_by_key(spark, table):
    keys = make_df(spark, SCHEMA, [(1, 500, None), (2, 1, "c"), (4, 1, "e")])
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, [(4, 1, "e")]), keys)
        assert_same_rows(table.read(), [(1, 1, "a"), (-3, 1, "d"), (4, 1, "e")])


def test_merge_recovers_all_rows_after_interrupted_partition_swap(
    spark, table, monkeypatch
):
    def truncate_partitions_and_fail(self, df, partitions):
        for partition in partitions.collect():
            partition_path = "/".join(
                f"{column}={value}" for column, value in partition.asDict().items()
            )
            df.limit(0).drop("term").write.parquet(
                f"{self.path}/{partition_path}", mode="overwrite"
            )
        raise RuntimeError("stopped by the test")

    table.append(make_df(spark, SCHEMA, [(1, 2, "to be corrected")]))
    updates = make_df(spark, SCHEMA, [(1, 2, "b"), (2, 2, "new")])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "_replace_folders", truncate_partitions_and_fail)
        table.merge(updates, updates.select("term", "sitting"))
    assert table.read().filter("note = 'a'").isEmpty()

    table.merge(updates, updates.select("term", "sitting"))
    assert_same_rows(table.read(), [*ROWS, (1, 2, "b"), (2, 2, "new")])


def test_merge_rewrites_only_updated_partitions_and_clears_journal(spark, table):
    original_mtimes = get_parquet_mtimes(f"{table.path}/term=1")
    updates = make_df(spark, SCHEMA, [(1, 2, "new"), (2, 1, "corrected")])
    table.merge(updates, updates.select("term", "sitting"))
    assert_same_rows(
        table.read(), [*ROWS[:2], ROWS[3], (1, 2, "new"), (2, 1, "corrected")]
    )
    assert original_mtimes.items() < get_parquet_mtimes(f"{table.path}/term=1").items()
    assert not list(Path(table.path, "_journal").rglob("*.parquet"))


def test_compaction_rewrites_only_partitions_with_too_many_small_files(spark, table):
    original_mtimes = get_parquet_mtimes(f"{table.path}/term=1")
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [ROWS[2]]))
    table.compact(lambda df: df.distinct(), max_small_files=2)
    assert_same_rows(table.read(), ROWS)
    assert (
        len(get_parquet_mtimes(f"{table.path}/term=2")) == 1
        and get_parquet_mtimes(f"{table.path}/term=1") == original_mtimes
    )


def test_append_ignores_leftover_task_output_from_killed_job(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, SCHEMA, ROWS)
    df.write.partitionBy("term").parquet(
        f"{tmp_path}/_temporary/0/task_of_the_killed_job"
    )
    table.append(df)
    assert_same_rows(table.read(), ROWS)


def test_update_requires_finished_layer_or_retry_of_interrupted_write(spark, tmp_path):
    layer = Layer.silver(spark, str(tmp_path))
    with pytest.raises(UnfinishedLayerError, match="not been built"):
        layer.check_updatable("first", Rules())
    with pytest.raises(KeyboardInterrupt), layer.writing("first", Rules()):
        raise KeyboardInterrupt
    with pytest.raises(UnfinishedLayerError, match="'first' did not finish"):
        layer.check_updatable("second", Rules())
    layer.check_updatable("first", Rules())


def test_update_rejects_changed_rules(spark, tmp_path):
    layer = Layer.gold(spark, str(tmp_path))
    with layer.writing("build", Rules(threshold=80)):
        assert not layer.has_finished("build", Rules(threshold=80))
    layer.check_updatable("merge", Rules(threshold=80.0))
    with pytest.raises(ValueError, match="threshold 80"):
        layer.check_updatable("merge", Rules())


def test_staging_uses_checkpoint_dir_and_removes_only_staged_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.staging(spark) as stage:
        staged_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.is_relative_to(
            scratch.get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not staged_file.exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_materializer_keeps_only_latest_state(spark):
    materialize = scratch.make_iteration_materializer(spark)
    first_df = materialize(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert materialize(first_df.union(first_df)).count() == 6
    assert not first_file.exists()


def test_read_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    original_conf = session.conf.getAll
    assert VotingRecord.open(session, odd_dir).party_lines.count() > 0
    assert session.conf.getAll == original_conf


def test_temporary_settings_preserve_caller_config_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the caller")
    with temporary_settings(session, {"chosen": "by us", "open": "by us"}):
        assert (session.conf.get("chosen"), session.conf.get("open")) == (
            "by the caller",
            "by us",
        )
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == (
        "by the caller",
        None,
    )
