"""Live tables fed by a stream of voting headers with the schema of the archive's ``votings`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import vote_day
from rollcall.functions.measures import has_passed
from rollcall.operators.sequences import sessionize_votings
from rollcall.operators.silver import ARCHIVE_HEADER_COLUMN_MAP
from rollcall.rules import ELECTRONIC
from rollcall.schemas import (
    BIGINT,
    DATE,
    SITTING_KEY,
    STRING,
    VOTING_KEY,
    voting_keyed_struct,
    struct_of,
)
from rollcall.sources.scratch import Stage
from rollcall.streaming.live_table import LedgerTable, LiveTable

LATE_AFTER_DAYS = 2


class LiveDailyActivity(LiveTable):
    """Voting counts by term and event date. ``vote_day`` is null if the date cannot be parsed.

    There are far fewer headers than ballots, so their deduplication keys and the running counts
    are kept in Spark's state store, and each micro-batch emits only the days that changed.
    """

    schema = struct_of(
        term=BIGINT,
        vote_day=DATE,
        n_votings=BIGINT,
        n_electronic=BIGINT,
        n_passed=BIGINT,
        n_late=BIGINT,
    )
    output_mode = "update"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (votings_df,) = streams
        day = vote_day(F.col("date"))
        flags = {
            "n_electronic": F.col("kind") == ELECTRONIC,
            "n_passed": has_passed(),
            "n_late": F.date_diff(F.col("fetched_at").cast("date"), day)
            > LATE_AFTER_DAYS,
        }
        return (
            votings_df.withColumnsRenamed(ARCHIVE_HEADER_COLUMN_MAP)
            .select(
                *VOTING_KEY,
                day.alias("vote_day"),
                *(flag.alias(name) for name, flag in flags.items())
            )
            .dropDuplicates(VOTING_KEY)
            .groupBy("term", "vote_day")
            .agg(
                F.count("*").alias("n_votings"),
                *(F.count_if(name).alias(name) for name in flags)
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        daily_counts_df = stage(batch_df)
        self.table.merge(daily_counts_df, daily_counts_df.select("term", "vote_day"))


class LiveVotingBlocks(LedgerTable):
    """Each sitting's votings, sessionized into blocks of back-to-back votings.

    A late-arriving voting can merge two blocks, so each batch recomputes all blocks of the affected sittings.
    """

    schema = struct_of(
        term=BIGINT,
        sitting=BIGINT,
        block_start=STRING,
        block_end=STRING,
        n_votings=BIGINT,
        min_vote_id=BIGINT,
        max_vote_id=BIGINT,
    )
    ledger_schema = voting_keyed_struct(date=STRING)
    scope = SITTING_KEY

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*VOTING_KEY, F.col("vote_date").alias("date")).distinct()

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return sessionize_votings(entries_df)
