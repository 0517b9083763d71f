"""Compute attendance and voting participation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import ABSENT, PRESENT, is_attended, is_cast
from rollcall.functions.measures import pct
from rollcall.operators.packing import (
    count_set_bits,
    repartition_by_voting_range,
    pack_bitmaps,
    merge_bitmaps,
    unpack_bitmaps,
    unpack_with_members,
)
from rollcall.operators.skew import top_k_overall
from rollcall.schemas import (
    BALLOT_KEY,
    MEMBER_KEY,
    SITTING_KEY,
    VOTES_ENRICHED_SCHEMA,
    VOTING_KEY,
)

PREVIEW_ROWS = 30

# Grouping columns for each level of the participation rollup.
_ROLLUP_LEVELS = {
    "sitting": ["term", "sitting"],
    "club": ["term", "club"],
    "term": ["term"],
    "all": [],
}


def get_member_names(mps: DataFrame) -> DataFrame:
    """Return the distinct names by term and member."""
    return mps.select(*MEMBER_KEY, "first_name", "last_name").distinct()


def votes_enriched(ballots: DataFrame, mps: DataFrame) -> DataFrame:
    """Return deduplicated ballots with their raw labels and member names, clustered by term."""
    enriched = unpack_with_members(
        pack_bitmaps(ballots), mps.select(*MEMBER_KEY, "first_name", "last_name")
    )
    return enriched.withColumnRenamed("club", "club_at_vote").select(
        VOTES_ENRICHED_SCHEMA.names
    )


def preview_votes(
    ballots: DataFrame, mps: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` rows of :func:`votes_enriched` in key order."""
    # The first n ballots belong to the first n votings, so only those votings need to be shuffled.
    first_votings = (
        ballots.select(VOTING_KEY).distinct().orderBy(VOTING_KEY).limit(n_rows)
    )
    candidates = ballots.join(F.broadcast(first_votings), VOTING_KEY, "left_semi")
    enriched = (
        candidates.distinct()
        .orderBy(BALLOT_KEY)
        .limit(n_rows)
        .join(get_member_names(mps), MEMBER_KEY, "left")
    )
    return (
        enriched.withColumnRenamed("club", "club_at_vote")
        .select(VOTES_ENRICHED_SCHEMA.names)
        .orderBy(BALLOT_KEY)
    )


def compute_attendance(ballots: DataFrame, mps: DataFrame) -> DataFrame:
    """Count each member's total and attended (non-absent) ballots across all voting kinds."""
    packed = pack_bitmaps(
        ballots.select(*BALLOT_KEY, is_attended(F.col("vote")).alias("attended"))
    )
    attendance_flags = unpack_bitmaps(repartition_by_voting_range(packed))
    counts = attendance_flags.groupBy(MEMBER_KEY).agg(
        F.count("*").alias("total_votes"), F.count_if("attended").alias("attended")
    )
    enriched = counts.join(get_member_names(mps), MEMBER_KEY, "left")
    return enriched.select(
        *MEMBER_KEY, "first_name", "last_name", "total_votes", "attended"
    )


def compute_attendance_from_enriched(votes_enriched: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`compute_attendance` from the stored :func:`votes_enriched` table."""
    by_member = votes_enriched.groupBy(*MEMBER_KEY, "first_name", "last_name")
    return by_member.agg(
        F.count("*").alias("total_votes"),
        F.count_if(is_attended(F.col("vote"))).alias("attended"),
    )


def find_lowest_attendance(attendance: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` members who attended the fewest votings in a term, ranked by count rather than rate."""
    return top_k_overall(attendance, ["attended", *MEMBER_KEY], k)


def count_ballots_by_category(electronic_ballots: DataFrame) -> DataFrame:
    """Count each member's ballots by category: cast, absent, present without voting, and other."""
    vote = F.col("vote")
    categories = {
        "n_voted": is_cast(vote),
        "n_absent": vote == ABSENT,
        "n_present_no_vote": vote == PRESENT,
    }
    counts = (
        unpack_bitmaps(
            repartition_by_voting_range(electronic_ballots).withColumns(categories)
        )
        .groupBy(MEMBER_KEY)
        .agg(
            F.count("*").alias("n_votes_total"),
            *(F.count_if(name).alias(name) for name in categories),
        )
    )
    return counts.withColumn(
        "n_other", F.col("n_votes_total") - sum(map(F.col, categories))
    )


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    """Repeat each row once per rollup level, with that level's ``group_`` columns populated and the others null."""

    def build_group_key(level: str) -> Column:
        values = (
            F.when(F.lit(name in _ROLLUP_LEVELS[level]), F.col(name)).alias(
                f"group_{name}"
            )
            for name in ("term", "sitting", "club")
        )
        return F.struct(F.lit(level).alias("level"), *values)

    return df.select("*", F.inline(F.array(*map(build_group_key, _ROLLUP_LEVELS))))


def compute_participation_rollup(ballots: DataFrame) -> DataFrame:
    """Roll up participation by sitting, club, term and overall, with exact distinct counts of votings and members."""
    packed = repartition_by_voting_range(pack_bitmaps(ballots), whole_votings=True)
    group_cols = ["level", "group_term", "group_sitting", "group_club"]
    counts = {
        "n_ballots": count_set_bits(),
        "n_voted": count_set_bits(is_cast(F.col("vote"))),
        "n_attended": count_set_bits(is_attended(F.col("vote"))),
    }
    club_votings = packed.groupBy("neighbourhood", *VOTING_KEY, "club").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    voting_counts = (
        _explode_rollup_levels(club_votings)
        .groupBy(*group_cols, "neighbourhood", *VOTING_KEY)
        .agg(F.lit(1).alias("n_votings"), *(F.sum(name).alias(name) for name in counts))
    )
    member_blocks = merge_bitmaps(
        _explode_rollup_levels(merge_bitmaps(packed, *SITTING_KEY, "club")),
        *group_cols,
        "term",
    )
    member_counts = member_blocks.select(
        *group_cols, F.bit_count("id_bits").alias("n_members")
    )
    return (
        voting_counts.unionByName(member_counts, allowMissingColumns=True)
        .groupBy(
            [F.col(name).alias(name.removeprefix("group_")) for name in group_cols]
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "n_ballots",
                    "n_votings",
                    "n_members",
                    "n_voted",
                    "n_attended",
                )
            )
        )
        .withColumn("attendance_pct", pct(F.col("n_attended"), F.col("n_ballots")))
    )
