"""Test that streaming tables converge to the batch result regardless of micro-batch boundaries, order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rollcall.schemas import INPUT_SCHEMAS
from rollcall.sources.inputs import stream_input
from rollcall.streaming.files import LiveVotes
from rollcall.streaming.headers import LiveVotingBlocks
from tests.comparing import sorted_rows
from tests.samples import NOON, make_arrow_table, make_voting_json
from tests.stopping import get_parquet_mtimes


def append_stream_file(input_dir: Path, table_name: str, rows) -> None:
    """Write ``rows`` as a new Parquet file in a streaming source table."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def test_late_arriving_voting_merges_two_existing_blocks(spark, tmp_path):
    live_blocks = LiveVotingBlocks(spark, str(tmp_path / "live"))
    batches = [
        ([(1, "10:00"), (3, "11:00")], [(1, 1), (3, 3)]),
        ([(2, "10:30")], [(1, 3)]),
    ]
    for votings, expected_blocks in batches:
        append_stream_file(
            tmp_path,
            "votings",
            [(1, 1, vote_id, 1, f"2024-01-01T{time}:00") for vote_id, time in votings],
        )
        result_df = live_blocks.catch_up(stream_input(spark, str(tmp_path), "votings"))
        assert sorted_rows(result_df, "min_vote_id", "max_vote_id") == expected_blocks


def test_new_votings_are_append_only_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LiveVotes, "compact_every", 3)
    live_votes = LiveVotes(spark, str(tmp_path / "live"))
    mtimes_by_batch = []
    for number in (1, 2, 3):
        append_stream_file(
            tmp_path,
            "voting_files",
            [(str(number), NOON, make_voting_json(1, 1, number, [(1, "A", "YES")]))],
        )
        assert (
            live_votes.catch_up(
                stream_input(spark, str(tmp_path), "voting_files")
            ).count()
            == number
        )
        mtimes_by_batch.append(get_parquet_mtimes(live_votes.table.path))
    assert mtimes_by_batch[0].items() < mtimes_by_batch[1].items()
    assert (
        len(mtimes_by_batch[2])
        == len(get_parquet_mtimes(live_votes.versions.path))
        == 2
    )
