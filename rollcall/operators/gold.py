"""Build the member-level gold tables. The fourth gold table, ``party_lines``, is in :mod:`rollcall.operators.lines`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import (
    ABSENT,
    CHOICES,
    PRESENT,
    is_cast,
    label_columns,
    normalize_vote,
)
from rollcall.functions.measures import rounded_pct
from rollcall.operators.lines import filter_electronic_votings, follows_line
from rollcall.operators.packing import (
    bitmap_agg,
    block_index,
    unpack_bitmaps,
    unpack_with_members,
)
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import GOLD_SCHEMAS, MEMBER_KEY, VOTING_KEY
from rollcall.sources.layout import spread, estimate_task_count


def _loyalty_flags() -> dict[str, Column]:
    """Build agreement flags for the simple and strict party lines. ``_all`` treats a null ``_voted`` flag as false."""
    flags = {}
    for line_type in ("simple", "strict"):
        flags[f"{line_type}_voted"] = follows_line(line_type)
        flags[f"{line_type}_all"] = follows_line(line_type).eqNullSafe(True)
    return flags


def _roster_columns(mps: DataFrame, table_name: str) -> DataFrame:
    """Select the roster columns that appear in the given gold table's schema.

    ``club_end_of_term`` is the member's club as of the latest roster fetch.
    """
    roster = mps.withColumnRenamed("club", "club_end_of_term")
    return roster.select(
        [name for name in roster.columns if name in GOLD_SCHEMAS[table_name].names]
    )


def with_headers(
    packed: DataFrame, voting_meta: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to electronic votings and add their date, title and topic in a single join."""
    headers = filter_electronic_votings(voting_meta, rules).select(
        *VOTING_KEY, "date", "title", "topic"
    )
    return packed.join(headers.dropDuplicates(VOTING_KEY), VOTING_KEY)


def loyalty_facts(
    enriched: DataFrame, packed: DataFrame, mps: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ballot with voting and member details, party lines and four agreement flags, clustered by term.

    :param enriched: ballots with their club's party lines, passed through :func:`with_headers`.
    :param packed: the packed ballots that ``enriched`` was derived from.
    """
    flagged = enriched.select(
        "*",
        F.col("club").alias("club_at_vote"),
        *label_columns(F.col("vote"), rules.kept_labels),
        *(flag.alias(f"agrees_{name}") for name, flag in _loyalty_flags().items()),
    )
    facts = unpack_with_members(
        flagged, _roster_columns(mps, "loyalty_facts"), voters=packed
    )
    return facts.select(GOLD_SCHEMAS["loyalty_facts"].names)


def mp_career(
    lined: DataFrame, mps: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute participation and four loyalty rates per term and member. The roster is joined after aggregation."""
    flags = _loyalty_flags()
    label = normalize_vote(F.col("vote"), rules.kept_labels)
    count_conditions = {
        "n_voted": is_cast(F.col("vote")),
        "n_absent": label == ABSENT,
        "n_present_no_vote": label == PRESENT,
    }
    ballots = unpack_bitmaps(lined.withColumns({**flags, **count_conditions}))
    totals = ballots.groupBy(MEMBER_KEY).agg(
        F.count("*").alias("n_votes_total"),
        *(F.count_if(name).alias(name) for name in count_conditions),
        *(
            rounded_pct(F.count_if(name), F.count(name)).alias(f"loyalty_{name}_pct")
            for name in flags
        ),
    )
    roster = _roster_columns(mps, "mp_career").distinct()
    return totals.join(roster, MEMBER_KEY, "left").select(
        GOLD_SCHEMAS["mp_career"].names
    )


def _bitmaps_by_member(tallied: DataFrame) -> DataFrame:
    """Build voting bitmaps for each vote choice and strict party line, per member, club and block of 64 votings.

    Votings are numbered consecutively within each ``neighbourhood`` to keep the bitmaps dense even for short sittings.
    """
    voting_index = F.dense_rank().over(
        Window.partitionBy("neighbourhood").orderBy(VOTING_KEY)
    )
    required_cols = [
        "neighbourhood",
        "term",
        "club",
        "vote",
        "party_line_strict",
        "id_block",
        "id_bits",
    ]
    ballots = unpack_bitmaps(
        tallied.select(*required_cols, voting_index.alias("number"))
    )

    def build_choice_bitmaps(column: str) -> list[Column]:
        return [
            bitmap_agg("number", F.col(column) == choice).alias(choice)
            for choice in CHOICES
        ]

    return ballots.groupBy(
        "neighbourhood", block_index("number"), "term", "club", "mp_id"
    ).agg(
        F.struct(
            *build_choice_bitmaps("vote"), bitmap_agg("number").alias("all")
        ).alias("ballots"),
        *build_choice_bitmaps("party_line_strict"),
    )


def _with_club_lines(member_bitmaps: DataFrame) -> DataFrame:
    """Pair each member's bitmaps with the ``lines`` of every ``evaluated_club``, within the same partition."""
    block_key = ["neighbourhood", "id_block", "term"]
    line_bitmaps = {
        choice: F.bit_or(choice).over(Window.partitionBy(*block_key, "club"))
        for choice in CHOICES
    }
    any_line = F.expr(" | ".join(CHOICES))
    club = F.struct(
        F.col("club").alias("evaluated_club"),
        F.struct(*CHOICES, any_line.alias("all")).alias("lines"),
    )
    clubs = F.collect_set(F.when(any_line != 0, club)).over(
        Window.partitionBy(block_key)
    )
    with_clubs = member_bitmaps.withColumns(line_bitmaps).withColumn("clubs", clubs)
    return with_clubs.select(
        "neighbourhood", *MEMBER_KEY, "club", "ballots", F.inline("clubs")
    )


def mp_vs_all_parties(tallied: DataFrame, mps: DataFrame) -> DataFrame:
    """Compute agreement with every club's strict party line, per person, term and club at the time of the vote.

    Members missing from the roster have a null ``person_id`` and are aggregated together, as are members whose
    identity hashes collide. Ballots and party lines are packed into bitmaps, so each row compares up to 64 votings.
    """

    def count_overlap(ballot_field: str, line_field: str) -> Column:
        return F.bit_count(
            F.col("ballots")[ballot_field].bitwiseAND(F.col("lines")[line_field])
        )

    counts = {
        "n_agree": sum(count_overlap(choice, choice) for choice in CHOICES),
        "n_compared": sum(count_overlap(choice, "all") for choice in CHOICES),
        "n_votes_total": count_overlap("all", "all"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in counts]
    n_tasks = estimate_task_count(tallied, mps)
    partial_counts = (
        _with_club_lines(_bitmaps_by_member(tallied))
        .filter(counts["n_votes_total"] > 0)
        .groupBy("neighbourhood", *MEMBER_KEY, "club", "evaluated_club")
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    # The member aggregation and roster join share one shuffle, and all later grouping by person and term shares another.
    # Roster partitions are small enough for a shuffle hash join, which avoids sorting the much larger aggregated side.
    roster = spread(
        mps.select(*MEMBER_KEY, "person_id"), *MEMBER_KEY, n_tasks=n_tasks
    ).distinct()
    by_member = (
        spread(partial_counts, *MEMBER_KEY, n_tasks=n_tasks)
        .groupBy(*MEMBER_KEY, "club", "evaluated_club")
        .agg(*sum_exprs)
        .join(roster.hint("shuffle_hash"), MEMBER_KEY, "left")
    )
    return (
        spread(by_member, "person_id", "term", n_tasks=n_tasks)
        .groupBy(
            "person_id", "term", F.col("club").alias("club_at_vote"), "evaluated_club"
        )
        .agg(*sum_exprs)
        .withColumn("agreement_pct", rounded_pct(F.col("n_agree"), F.col("n_compared")))
    )
