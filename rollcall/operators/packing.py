"""Pack ballots into bitmaps of member ids.

Ballots are by far the largest table, and they may contain duplicates. Deduplicating with
``distinct`` would shuffle every row. Instead, ballots that differ only by member are aggregated
into one row per block of 64 member ids: ``id_block`` identifies the block and ``id_bits`` has one
bit per member. Setting a bit is idempotent, so a single map-side aggregation both deduplicates
the data and makes it several times smaller before the shuffle. Joins and tallies then operate on
packed rows, which are unpacked only in the stage that aggregates by member or writes the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import join_aggregate
from rollcall.schemas import BALLOT_KEY, MEMBER_KEY, SITTING_KEY, VOTING_KEY
from rollcall.sources.layout import (
    spread,
    sitting_range,
    estimate_task_count,
    vote_range,
)

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def _bit_position(id_col: str) -> Column:
    return F.col(id_col).bitwiseAND(BLOCK_SIZE - 1).cast("int")


def block_index(id_col: str) -> Column:
    """Return the ``id_block`` that contains an id."""
    return F.shiftright(id_col, BLOCK_BITS).cast("bigint").alias("id_block")


def bitmap_agg(id_col: str, condition: Column | None = None) -> Column:
    """Aggregate the ids of one block into a bitmap, optionally only for rows that match ``condition``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_position(id_col))
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def pack_bitmaps(df: DataFrame, id_col: str = "mp_id") -> DataFrame:
    """Pack ``id_col`` into ``id_block`` and ``id_bits``, grouping by all other columns."""
    group_cols = [name for name in df.columns if name != id_col]
    packed = df.groupBy(*group_cols, block_index(id_col)).agg(
        bitmap_agg(id_col).alias("id_bits")
    )
    # Keys are never null, but joins add this filter anyway. If only some consumers of the result had it,
    # Spark could not reuse one scan across them.
    key_cols = ["id_block", *(name for name in BALLOT_KEY if name in group_cols)]
    return packed.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))


def merge_bitmaps(packed: DataFrame, *group_cols: str) -> DataFrame:
    """Merge bitmaps by ``group_cols`` with a bitwise OR, so that each member counts once per group."""
    return packed.groupBy(*group_cols, "id_block").agg(
        F.bit_or("id_bits").alias("id_bits")
    )


def repartition_by_voting_range(
    packed: DataFrame, whole_votings: bool = False, n_tasks: int | None = None
) -> DataFrame:
    """Repartition by a new ``neighbourhood`` key, which co-locates up to 8,192 adjacent votings of a term.

    Packing distributes a term's rows across all partitions. Without repartitioning, a task would seldom
    see a member twice, so partial aggregation by member would still leave nearly every ballot to be shuffled.

    :param whole_votings: co-locate all members of a voting, with at most 1,024 votings per key. Otherwise
        members are split into ranges of 4,096 ids.
    """
    bucket = (
        F.shiftright("sitting", 4)
        if whole_votings
        else F.shiftright("id_block", BLOCK_BITS)
    )
    partition_key = F.xxhash64("term", sitting_range(), block_index("vote_id"), bucket)
    return spread(
        packed.withColumn("neighbourhood", partition_key),
        "neighbourhood",
        n_tasks=n_tasks,
    )


def filter_and_repartition_votings(packed: DataFrame, votings: DataFrame) -> DataFrame:
    """Filter ballots to ``votings`` and apply :func:`repartition_by_voting_range` with ``whole_votings``.

    Joining on the voting key would shuffle and sort all ballots again. Instead ``votings``, which may contain
    duplicates, is co-partitioned with the ballots as one bitmap of voting ids for each of a key's 16 sittings.
    """
    n_tasks = estimate_task_count(packed, votings)
    voting_bitmaps = pack_bitmaps(
        repartition_by_voting_range(votings.select(VOTING_KEY), True, n_tasks),
        "vote_id",
    )
    voting_bitmaps = voting_bitmaps.select(
        "neighbourhood", F.struct(*SITTING_KEY, "id_block", "id_bits").alias("listed")
    )
    same_sitting = (F.col("term") == F.col("listed.term")) & (
        F.col("sitting") == F.col("listed.sitting")
    )
    same_block = same_sitting & (
        F.shiftright("vote_id", BLOCK_BITS) == F.col("listed.id_block")
    )
    return (
        repartition_by_voting_range(packed, True, n_tasks)
        .join(voting_bitmaps.hint("shuffle_hash"), "neighbourhood")
        .filter(
            F.bit_get(
                F.when(same_block, F.col("listed.id_bits")), _bit_position("vote_id")
            )
            == 1
        )
        .select(*packed.columns, "neighbourhood")
    )


def unpack_bitmaps(packed: DataFrame, id_col: str = "mp_id") -> DataFrame:
    """Explode bitmaps into one row per set bit, restoring ``id_col``. A binary search avoids scanning unset bits."""
    passthrough_cols = [
        name for name in packed.columns if name not in ("id_block", "id_bits", id_col)
    ]
    input_cols = [*passthrough_cols, "id_block", "id_bits"]
    exploded = packed.selectExpr(
        *input_cols, "posexplode(array_repeat(0, bit_count(id_bits))) AS (nth, slot)"
    )
    for width in (BLOCK_SIZE >> step for step in range(1, BLOCK_BITS + 1)):
        n_below = f"bit_count(shiftleft(id_bits, {BLOCK_SIZE - width} - slot))"
        exploded = exploded.withColumn(
            "slot", F.expr(f"slot | if({n_below} <= nth, {width}, 0)")
        )
    # The generator blocks predicate pushdown of the id filters that every join adds. Otherwise each binary search
    # step would double their size, until the generated method is too long for the JVM to compile.
    return exploded.selectExpr(
        *passthrough_cols,
        f"explode(array(shiftleft(id_block, {BLOCK_BITS}) + slot)) AS {id_col}",
    )


def unpack_with_members(
    packed: DataFrame, members: DataFrame, voters: DataFrame | None = None
) -> DataFrame:
    """Unpack ballots and add the columns of ``members``, which are null for members missing from the roster.

    Unpacking uses a sort-merge join of each bitmap with the at most 64 members of its block.
    The wide rows are therefore produced already clustered and sorted by term, and can be written
    without another shuffle or sort. The join key splits large terms by sitting, voting and member range.

    :param voters: a superset of the ballots in ``packed``, also packed, that is cheaper to recompute.
    """
    range_cols = {"stretch": sitting_range(), "vote_range": vote_range()}
    voters = unpack_bitmaps(
        merge_bitmaps((voters or packed).withColumns(range_cols), "term", *range_cols)
    )
    enriched_voters = voters.join(
        members.dropDuplicates(MEMBER_KEY), MEMBER_KEY, "left"
    ).select("*", block_index("mp_id"))
    join_key = ["term", *range_cols, "id_block"]
    n_tasks = estimate_task_count(packed)
    return (
        spread(packed.withColumns(range_cols), *join_key, n_tasks=n_tasks)
        .join(
            spread(enriched_voters, *join_key, n_tasks=n_tasks).hint("merge"), join_key
        )
        .filter(F.bit_get("id_bits", _bit_position("mp_id")) == 1)
        .drop(*range_cols, "id_block", "id_bits")
    )


def split_by_member_attributes(packed: DataFrame, members: DataFrame) -> DataFrame:
    """Filter packed ballots to ``members`` and split the bitmaps by that table's attribute columns."""
    masks = pack_bitmaps(members).withColumnRenamed("id_bits", "mask")
    masked = join_aggregate(packed, masks, ["term", "id_block"])
    return (
        masked.withColumn("id_bits", F.col("id_bits").bitwiseAND(F.col("mask")))
        .filter("id_bits != 0")
        .drop("mask")
    )


def count_set_bits(condition: Column | None = None) -> Column:
    """Count the set bits across packed rows, optionally only for rows that match ``condition``."""
    bit_count = F.bit_count("id_bits")
    return F.sum(
        bit_count if condition is None else F.when(condition, bit_count).otherwise(0)
    )


def bits_after(bitmap: Column, id_col: str) -> Column:
    """Shift a block's bitmap to keep the ids above ``id_col``, with the next id at bit 0. Never negative."""
    return F.call_function(
        "shiftright", F.shiftrightunsigned(bitmap, 1), _bit_position(id_col)
    )
