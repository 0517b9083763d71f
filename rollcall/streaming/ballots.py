"""Live tables fed by a stream of flat ballots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import is_attended, is_cast
from rollcall.operators import lines
from rollcall.operators.packing import (
    bitmap_agg,
    block_index,
    count_set_bits,
    pack_bitmaps,
    merge_bitmaps,
)
from rollcall.plans.parallel import run_concurrently
from rollcall.rules import DEFAULT_RULES, ELECTRONIC, Rules
from rollcall.schemas import (
    BALLOT_KEY,
    BIGINT,
    BOOLEAN,
    GOLD_SCHEMAS,
    MEMBER_KEY,
    SITTING_KEY,
    STRING,
    VOTING_KEY,
    voting_keyed_struct,
    struct_of,
)
from rollcall.sources.scratch import Stage
from rollcall.sources.tables import BucketedTable
from rollcall.streaming.live_table import LedgerTable, LiveTable, Sink

# Identifies one member's bitmap for a block of 64 votings.
_MEMBER_BLOCK_KEY = [*MEMBER_KEY, "sitting", "id_block"]


class LivePartyLines(LedgerTable):
    """The gold ``party_lines`` table, limited to the votings in a static header table."""

    schema = GOLD_SCHEMAS["party_lines"]
    ledger_schema = voting_keyed_struct(
        club=STRING, vote=STRING, id_block=BIGINT, id_bits=BIGINT
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        voting_meta: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, base_dir)
        self.voting_meta = voting_meta
        self.rules = rules

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return lines.semi_join_electronic_votings(
            pack_bitmaps(batch_df), self.voting_meta, self.rules
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return lines.party_lines(
            merge_bitmaps(entries_df, *VOTING_KEY, "club", "vote"), self.rules
        )


class LiveParticipation(LiveTable):
    """Attendance counts per member, with the member's club as of their latest voting.

    Ballots are deduplicated against a ledger of bitmaps, and only new ones are added to the
    stored counts. Each row records the last batch applied to it, so retries do not double-count.
    """

    schema = struct_of(
        term=BIGINT,
        mp_id=BIGINT,
        total_votes=BIGINT,
        attended=BIGINT,
        n_voted=BIGINT,
        last_sitting=BIGINT,
        last_vote_id=BIGINT,
        current_club=STRING,
        batch_id=BIGINT,
    )

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        ledger_schema = struct_of(
            **dict.fromkeys([*_MEMBER_BLOCK_KEY, "id_bits", "batch_id"], BIGINT)
        )
        self.ledger = BucketedTable.open(spark, f"{base_dir}/ledger", ledger_schema)

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def stores(self, batch_id: int) -> list[Sink]:
        def compact_ledger(ledger_df: DataFrame) -> DataFrame:
            # Drop entries from an interrupted attempt at this batch; the retry is about to write them again.
            prior_blocks = ledger_df.filter(F.col("batch_id") < batch_id).groupBy(
                _MEMBER_BLOCK_KEY
            )
            return prior_blocks.agg(
                F.bit_or("id_bits").alias("id_bits"),
                F.max("batch_id").alias("batch_id"),
            )

        return [*super().stores(batch_id), (self.ledger, compact_ledger)]

    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        incoming_df = stage(
            self._pack_votings(batch_df).withColumn("batch_id", F.lit(batch_id))
        )
        member_keys_df = incoming_df.select(MEMBER_KEY)
        existing_df = self.table.lookup(member_keys_df)
        increments_df = self._add_up(self._count_unseen(incoming_df, batch_id))
        unapplied_df = increments_df.join(
            existing_df.filter(F.col("batch_id") == batch_id), MEMBER_KEY, "left_anti"
        )
        totals_df = self._add_up(unapplied_df.unionByName(existing_df))
        run_concurrently(
            self.spark,
            [
                partial(self.table.merge, totals_df, member_keys_df),
                partial(self.ledger.append, incoming_df),
            ],
        )

    @staticmethod
    def _pack_votings(ballots_df: DataFrame) -> DataFrame:
        return ballots_df.groupBy(
            *MEMBER_KEY, "sitting", block_index("vote_id"), "club"
        ).agg(
            bitmap_agg("vote_id").alias("id_bits"),
            bitmap_agg("vote_id", is_attended(F.col("vote"))).alias("attended_bits"),
            bitmap_agg("vote_id", is_cast(F.col("vote"))).alias("cast_bits"),
            F.max("vote_id").alias("last_vote_id"),
        )

    def _count_unseen(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        prior_entries_df = self.ledger.lookup(incoming_df.select(SITTING_KEY)).filter(
            F.col("batch_id") < batch_id
        )
        seen_df = prior_entries_df.groupBy(_MEMBER_BLOCK_KEY).agg(
            F.bit_or("id_bits").alias("seen_bits")
        )
        unseen_mask = F.bitwise_not(F.zeroifnull("seen_bits"))
        bitmap_columns = {
            "total_votes": "id_bits",
            "attended": "attended_bits",
            "n_voted": "cast_bits",
        }
        return (
            incoming_df.join(seen_df, _MEMBER_BLOCK_KEY, "left")
            .withColumns(
                {
                    name: F.bit_count(unseen_mask.bitwiseAND(F.col(bits)))
                    for name, bits in bitmap_columns.items()
                }
            )
            .withColumnsRenamed({"sitting": "last_sitting", "club": "current_club"})
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_sitting", "last_vote_id", "current_club")).alias(
            "latest"
        )
        sums = [
            F.sum(name).alias(name) for name in ("total_votes", "attended", "n_voted")
        ]
        totals_df = counts_df.groupBy(MEMBER_KEY).agg(
            *sums, latest, F.max("batch_id").alias("batch_id")
        )
        return totals_df.select("*", "latest.*").drop("latest")


class LiveCompleteness(LedgerTable):
    """Per-voting status of whether the header and ballots have arrived and reconcile. Takes a stream of each."""

    schema = voting_keyed_struct(
        n_ballots=BIGINT, n_cast=BIGINT, total_voted=BIGINT, status=STRING
    )
    # An entry is a header, with ``is_electronic`` set, or a bitmap of members who did or didn't vote.
    ledger_schema = voting_keyed_struct(
        is_electronic=BOOLEAN,
        total_voted=BIGINT,
        did_vote=BOOLEAN,
        id_block=BIGINT,
        id_bits=BIGINT,
    )

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.table = BucketedTable.open(spark, self.table.path, self.schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        votings_df, ballots_df = streams
        is_electronic = F.col("kind").eqNullSafe(ELECTRONIC).alias("is_electronic")
        headers_df = votings_df.select(*VOTING_KEY, is_electronic, "total_voted")
        ballot_flags_df = ballots_df.select(
            *BALLOT_KEY, is_cast(F.col("vote")).alias("did_vote")
        )
        return headers_df.unionByName(ballot_flags_df, allowMissingColumns=True)

    def entries(self, batch_df: DataFrame) -> DataFrame:
        is_header = F.isnotnull("is_electronic")
        headers_df = batch_df.filter(is_header).drop("mp_id").distinct()
        return pack_bitmaps(batch_df.filter(~is_header)).unionByName(
            headers_df, allowMissingColumns=True
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        votings_df = (
            merge_bitmaps(
                entries_df, *VOTING_KEY, "is_electronic", "total_voted", "did_vote"
            )
            .groupBy(VOTING_KEY)
            .agg(
                count_set_bits(F.isnotnull("did_vote")).alias("n_ballots"),
                count_set_bits(F.col("did_vote")).alias("n_cast"),
                F.max("total_voted").alias("total_voted"),
                F.max("is_electronic").alias("is_electronic"),
            )
        )
        status = (
            F.when(F.isnull("is_electronic"), "no_header")
            .when(~F.col("is_electronic"), "not_electronic")
            .when(F.isnull("total_voted"), "no_total")
            .when(F.col("n_cast") < F.col("total_voted"), "waiting")
            .when(F.col("n_cast") > F.col("total_voted"), "excess")
            .otherwise("complete")
        )
        return votings_df.withColumn("status", status)
