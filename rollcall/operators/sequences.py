"""Gaps-and-islands operators: club spells, absence streaks, numbering gaps and voting sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import format_epoch_seconds, parse_epoch_seconds
from rollcall.functions.labels import ABSENT
from rollcall.operators.packing import bits_after, pack_bitmaps, unpack_bitmaps
from rollcall.schemas import BALLOT_KEY, MEMBER_KEY, SITTING_KEY, VOTING_KEY
from rollcall.sources.layout import spread, sitting_range, estimate_task_count

_SEGMENT_KEY = [*MEMBER_KEY, "stretch"]


def _run_start_bits(own_bits: Column, other_bits: Column) -> Column:
    """Return the bits of ``own_bits`` that start a run: the previous set bit is in ``other_bits``, or there is none.

    Adding one just above a set bit propagates a carry through the unused positions to the next set bit.
    The sum is computed halved and then shifted left so that it wraps around instead of overflowing.
    """
    unused_bits = F.bitwise_not(own_bits.bitwiseOR(other_bits))
    carry_bits = F.shiftleft(other_bits, 1).bitwiseOR(1)
    xor_bits = unused_bits.bitwiseXOR(carry_bits)
    half_sum = unused_bits.bitwiseAND(carry_bits) + F.shiftright(xor_bits, 1)
    return own_bits.bitwiseAND(F.shiftleft(half_sum, 1).bitwiseOR(1))


def _remaining_run_bits(own_bits: Column, other_bits: Column) -> Column:
    """Return the ``own_bits`` between ``vote_id`` and the next set bit of ``other_bits``, relative to ``vote_id + 1``."""
    later_other_bits = bits_after(other_bits, "vote_id")
    return bits_after(own_bits, "vote_id").bitwiseAND(
        later_other_bits.bitwiseXOR(later_other_bits - 1)
    )


def _find_runs_within_blocks(ballots: DataFrame, value: Column) -> DataFrame:
    """Find runs within each block of 64 voting numbers, using bitmaps so only each run's first ballot is unpacked."""
    packed = pack_bitmaps(ballots.select(*BALLOT_KEY, value.alias("value")), "vote_id")
    segments = spread(
        packed.withColumn("stretch", sitting_range()), *_SEGMENT_KEY
    ).withColumnRenamed("id_bits", "own")
    own_bits, other_bits, remaining_bits = map(F.col, ("own", "others", "rest"))
    all_bits = F.bit_or(own_bits).over(
        Window.partitionBy(*_SEGMENT_KEY, "sitting", "id_block")
    )
    run_starts = segments.withColumn(
        "others", all_bits.bitwiseXOR(own_bits)
    ).withColumn("id_bits", _run_start_bits(own_bits, other_bits))
    last_vote_id = F.col("vote_id") + F.when(remaining_bits == 0, 0).otherwise(
        F.length(F.bin(remaining_bits))
    )
    return (
        unpack_bitmaps(run_starts, "vote_id")
        .withColumn("rest", _remaining_run_bits(own_bits, other_bits))
        .select(
            *_SEGMENT_KEY,
            "value",
            F.struct("sitting", "vote_id").alias("first"),
            F.struct("sitting", last_vote_id.alias("vote_id")).alias("last"),
            (F.bit_count(remaining_bits) + 1).alias("n_ballots"),
            F.lit(True).alias("open_start"),
            F.lit(True).alias("open_end"),
        )
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with equal values that meet at open ends. Only each segment's outer ends stay open."""
    segment_window = Window.partitionBy(_SEGMENT_KEY).orderBy(
        "first.sitting", "first.vote_id"
    )
    same_value = F.col("value").eqNullSafe(F.lag("value").over(segment_window))
    continues_run = (
        same_value
        & F.col("open_start")
        & F.lag("open_end", 1, False).over(segment_window)
    )
    boundary_flags = {
        "starts_run": ~continues_run,
        "is_first": F.lag("n_ballots").over(segment_window).isNull(),
        "is_last": F.lead("n_ballots").over(segment_window).isNull(),
    }
    run_number = F.count_if("starts_run").over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        runs.withColumns(boundary_flags)
        .withColumn("run_number", run_number)
        .groupBy(*_SEGMENT_KEY, "run_number", "value")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_ballots").alias("n_ballots"),
            F.bool_or("is_first").alias("open_start"),
            F.bool_or("is_last").alias("open_end"),
        )
    )


def find_member_runs(ballots: DataFrame, value: Column) -> DataFrame:
    """Find each member's maximal runs of consecutive distinct ballots with the same ``value``.

    Comparison is null-safe. ``first`` and ``last`` hold the sitting and voting at a run's boundaries. Runs are
    merged hierarchically, from sittings to sitting ranges to the whole term. Only the first and last run of
    each range are merged in the final step, so no task processes a member's entire history.
    """
    range_runs = _merge_adjacent_runs(_find_runs_within_blocks(ballots, value))
    is_final = ~F.col("open_start") & ~F.col("open_end")
    regrouped = range_runs.withColumn("stretch", F.when(is_final, F.col("stretch")))
    runs = _merge_adjacent_runs(
        spread(regrouped, *_SEGMENT_KEY, n_tasks=estimate_task_count(ballots))
    )
    return runs.select(*MEMBER_KEY, "value", "first", "last", "n_ballots")


def _boundary_columns(first: Column, last: Column) -> list[Column]:
    bounds = {"from": first, "to": last}
    return [
        bound[name].alias(f"{prefix}_{name}")
        for prefix, bound in bounds.items()
        for name in ("sitting", "vote_id")
    ]


def compute_club_spells(ballots: DataFrame) -> DataFrame:
    """Return each member's club history, with one numbered row per continuous spell in a club or without one."""
    member_window = Window.partitionBy(MEMBER_KEY).orderBy("first")
    return spread(
        find_member_runs(ballots, F.col("club")),
        *MEMBER_KEY,
        n_tasks=estimate_task_count(ballots),
    ).select(
        *MEMBER_KEY,
        F.row_number().over(member_window).alias("spell_no"),
        F.col("value").alias("club"),
        *_boundary_columns(F.col("first"), F.col("last")),
        "n_ballots",
        F.lead("n_ballots").over(member_window).isNull().alias("is_last"),
    )


def count_club_transfers(spells: DataFrame) -> DataFrame:
    """Count transfers per term and pair of clubs, from :func:`compute_club_spells`. Null means no club."""
    previous_club = F.lag("club").over(
        Window.partitionBy(MEMBER_KEY).orderBy("spell_no")
    )
    transfers = spells.withColumn("from_club", previous_club).filter(
        F.col("spell_no") > 1
    )
    return transfers.groupBy("term", "from_club", F.col("club").alias("to_club")).agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("mp_id").alias("n_members"),
        F.min("from_sitting").alias("first_sitting"),
        F.max("from_sitting").alias("last_sitting"),
    )


def compute_absence_streaks(ballots: DataFrame) -> DataFrame:
    """Return each member's absence count, streak count and longest streak (the earliest on ties)."""
    streaks = find_member_runs(ballots, F.col("vote").eqNullSafe(ABSENT)).filter(
        "value"
    )
    longest_streak = F.min(F.struct(-F.col("n_ballots"), "first", "last"))
    return streaks.groupBy(MEMBER_KEY).agg(
        F.sum("n_ballots").alias("n_absent"),
        F.count("*").alias("n_streaks"),
        F.max("n_ballots").alias("longest"),
        *_boundary_columns(longest_streak["first"], longest_streak["last"]),
    )


def find_numbering_gaps(voting_meta: DataFrame) -> DataFrame:
    """Find the ranges of missing numbers between 1 and the highest voting number of each sitting.

    Each number emits a delta of +1 at its lower edge and -1 at its upper edge. The deltas of consecutive
    numbers cancel out, so only gap boundaries need to be sorted.
    """
    voting_keys = voting_meta.filter(F.col("vote_id") > 0).select(VOTING_KEY).distinct()
    edge_deltas = F.create_map(
        F.col("vote_id") - 1, F.lit(1), F.col("vote_id"), F.lit(-1)
    )
    edges = (
        voting_keys.select(*SITTING_KEY, F.explode(edge_deltas).alias("edge", "step"))
        .groupBy(*SITTING_KEY, "edge")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .withColumn(
            "last_seen",
            F.lag("edge", 1, 0).over(Window.partitionBy(SITTING_KEY).orderBy("edge")),
        )
    )
    return edges.filter((F.col("step") > 0) & (F.col("edge") > 0)).select(
        *SITTING_KEY,
        (F.col("last_seen") + 1).alias("gap_start"),
        F.col("edge").alias("gap_end"),
        (F.col("edge") - F.col("last_seen")).alias("n_missing"),
    )


def sessionize_votings(voting_meta: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Group each sitting's votings into blocks, starting a new block after a gap longer than ``max_gap_minutes``.

    Votings without a valid timestamp are dropped. Votings in the same ``max_gap_minutes``-wide time bucket
    always share a block, so they are pre-aggregated and only the buckets are sorted.
    """
    max_gap_seconds = max_gap_minutes * 60
    voting_times = (
        voting_meta.select(
            *VOTING_KEY, parse_epoch_seconds(F.col("date")).alias("second")
        )
        .dropna()
        .distinct()
    )
    time_buckets = voting_times.groupBy(
        *SITTING_KEY, F.floor(F.col("second") / max_gap_seconds)
    ).agg(
        F.min("second").alias("start"),
        F.max("second").alias("end"),
        F.count("*").alias("n_votings"),
        F.min("vote_id").alias("min_vote_id"),
        F.max("vote_id").alias("max_vote_id"),
    )
    sitting_window = Window.partitionBy(SITTING_KEY).orderBy("start")
    return (
        time_buckets.withColumn(
            "after_break",
            F.col("start") - F.lag("end").over(sitting_window) > max_gap_seconds,
        )
        .withColumn("block", F.count_if("after_break").over(sitting_window))
        .groupBy(*SITTING_KEY, "block")
        .agg(
            format_epoch_seconds(F.min("start")).alias("block_start"),
            format_epoch_seconds(F.max("end")).alias("block_end"),
            F.sum("n_votings").alias("n_votings"),
            F.min("min_vote_id").alias("min_vote_id"),
            F.max("max_vote_id").alias("max_vote_id"),
        )
        .drop("block")
    )
