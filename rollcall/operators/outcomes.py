"""Analyse voting outcomes and how clubs influenced them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import ABSTAIN, CHOICES, NO, PRESENT, YES, is_cast
from rollcall.functions.measures import has_passed, pct
from rollcall.operators.lines import choice_count_columns
from rollcall.operators.packing import count_set_bits, pack_bitmaps, merge_bitmaps
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import SITTING_KEY, VOTING_KEY
from rollcall.sources.layout import spread, estimate_task_count


def summarize_voting_outcomes(
    voting_meta: DataFrame, close_margin: int = 3
) -> DataFrame:
    """Count passed motions and find the closest voting per sitting, using the announced totals.

    A voting's margin is the number of YES votes whose loss or gain would flip its outcome.
    """
    surplus = F.col("yes") - F.col("majority_vote")
    margin = F.when(has_passed(), surplus + 1).otherwise(-surplus)
    votings = voting_meta.select(
        *VOTING_KEY, has_passed().alias("passed"), margin.alias("margin")
    ).distinct()
    closest = F.min(F.when(F.isnotnull("margin"), F.struct("margin", "vote_id")))
    return votings.groupBy(SITTING_KEY).agg(
        F.count("*").alias("n_votings"),
        F.count("passed").alias("n_decided"),
        F.count_if("passed").alias("n_passed"),
        F.count_if(F.col("margin") <= close_margin).alias("n_close"),
        closest["vote_id"].alias("closest_vote_id"),
        closest["margin"].alias("closest_margin"),
    )


def find_decisive_rebellions(party_lines: DataFrame) -> DataFrame:
    """Find votings whose outcome would flip if every cast ballot followed its club's strict line."""
    strict_line = F.when(F.col("club_at_vote").isNotNull(), F.col("party_line_strict"))

    def count_assuming_loyalty(choice: str) -> Column:
        loyal_count = F.when(strict_line == choice, F.col("voted_count")).otherwise(0)
        return F.sum(
            F.when(strict_line.isNull(), choice_count_columns()[choice]).otherwise(
                loyal_count
            )
        )

    votings = party_lines.groupBy(VOTING_KEY).agg(
        F.sum("yes_count").alias("yes_count"),
        F.sum("no_count").alias("no_count"),
        count_assuming_loyalty(YES).alias("loyal_yes"),
        count_assuming_loyalty(NO).alias("loyal_no"),
        F.sum(
            F.when(strict_line.isNull(), 0).otherwise(
                F.col("voted_count") - F.col("max_votes")
            )
        ).alias("n_rebels"),
    )
    results = votings.withColumn("carried", F.col("yes_count") > F.col("no_count"))
    return results.filter(F.col("carried") != (F.col("loyal_yes") > F.col("loyal_no")))


def find_club_walkouts(
    electronic_ballots: DataFrame, min_club_size: int = 5
) -> DataFrame:
    """Find votings in which at most a fifth of a club voted while more than half of all other members did."""
    club_counts = electronic_ballots.groupBy(*VOTING_KEY, "club").agg(
        count_set_bits().alias("club_size"),
        count_set_bits(is_cast(F.col("vote"))).alias("n_cast"),
        count_set_bits(F.col("vote") == PRESENT).alias("n_present"),
    )
    voting_window = Window.partitionBy(VOTING_KEY)
    other_member_counts = {
        "others_size": F.sum("club_size").over(voting_window) - F.col("club_size"),
        "others_cast": F.sum("n_cast").over(voting_window) - F.col("n_cast"),
    }
    return club_counts.withColumns(other_member_counts).filter(
        F.col("club").isNotNull()
        & (F.col("club_size") >= min_club_size)
        & (F.col("n_cast") * 5 <= F.col("club_size"))
        & (F.col("others_cast") * 2 > F.col("others_size"))
    )


def count_winning_coalitions(party_lines: DataFrame) -> DataFrame:
    """Count wins per term and coalition, the set of clubs whose simple line matched the winning side."""
    yes_total = F.sum("yes_count")
    no_total = F.sum("no_count")

    def collect_supporting_clubs(choice: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("party_line_simple") == choice, F.col("club_at_vote"))
            )
        )

    winners = F.when(yes_total > no_total, collect_supporting_clubs(YES)).when(
        no_total > yes_total, collect_supporting_clubs(NO)
    )
    votings = (
        party_lines.groupBy(VOTING_KEY)
        .agg(winners.alias("clubs"))
        .filter(F.col("clubs").isNotNull())
    )
    coalitions = votings.groupBy("term", "clubs").agg(F.count("*").alias("n_votings"))
    term_totals = coalitions.groupBy("term").agg(F.sum("n_votings").alias("n_decided"))
    share = pct(F.col("n_votings"), F.col("n_decided"))
    return (
        join_aggregate(coalitions, term_totals, ["term"])
        .withColumn("share_pct", share)
        .drop("n_decided")
    )


def compute_agenda_item_positions(
    party_lines: DataFrame, voting_meta: DataFrame
) -> DataFrame:
    """Summarize each club's positions and the final voting's outcome per agenda item, keyed by term and title."""
    item_key = ["term", "title"]
    headers = voting_meta.select(
        *VOTING_KEY, "title", "topic", has_passed().alias("passed")
    ).dropna(subset="title")
    lines = party_lines.withColumnsRenamed(
        {"club_at_vote": "club", "party_line_simple": "line"}
    )
    # Set the partition count explicitly: the join adds long text columns to narrow rows, and its tasks then sort them.
    n_tasks = estimate_task_count(lines)
    lines, headers = (
        spread(df, *VOTING_KEY, n_tasks=n_tasks) for df in (lines, headers)
    )
    joined = lines.join(headers.dropDuplicates(VOTING_KEY), VOTING_KEY)
    items = joined.groupBy(item_key).agg(
        F.count_distinct("sitting", "vote_id").alias("n_votings"),
        F.max(F.struct("sitting", "vote_id", "topic", "passed")).alias("final"),
    )
    choice_by_column = {"n_for": YES, "n_against": NO, "n_abstained": ABSTAIN}
    club_positions = joined.groupBy(*item_key, "club").agg(
        *(
            F.count_if(F.col("line") == choice).alias(name)
            for name, choice in choice_by_column.items()
        ),
        F.max(F.struct("sitting", "vote_id", "line")).alias("own_last"),
    )
    in_final_voting = F.expr(
        "own_last.sitting = final.sitting AND own_last.vote_id = final.vote_id"
    )
    return join_aggregate(
        club_positions.filter(F.isnotnull("club")), items, item_key
    ).select(
        *item_key,
        "club",
        "n_votings",
        *choice_by_column,
        *(
            F.col("final")[name].alias(f"final_{name}")
            for name in ("sitting", "vote_id", "topic")
        ),
        F.when(in_final_voting, F.col("own_last.line")).alias("final_line"),
        F.col("final.passed").alias("final_passed"),
    )


def compute_list_vote_results(list_choices: DataFrame) -> DataFrame:
    """Compute the tally, support percentage, rank and top supporting club for each option in each list voting."""
    packed = pack_bitmaps(list_choices.filter(F.isnotnull("vote")))
    count_conditions = {
        f"{choice.lower()}_count": F.col("vote") == choice for choice in CHOICES
    }
    count_conditions["other_count"] = ~is_cast(F.col("vote"))
    by_club = packed.groupBy(*VOTING_KEY, "option_number", "club").agg(
        *(
            count_set_bits(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    club_sort_key = F.when(
        F.col("club").isNotNull() & (F.col("yes_count") > 0),
        F.struct(-F.col("yes_count"), "club"),
    )
    options = by_club.groupBy(*VOTING_KEY, "option_number").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min(club_sort_key)["club"].alias("top_club"),
    )
    voter_counts = (
        merge_bitmaps(packed, *VOTING_KEY)
        .groupBy(VOTING_KEY)
        .agg(count_set_bits().alias("n_voters"))
    )
    return join_aggregate(options, voter_counts, VOTING_KEY).select(
        *VOTING_KEY,
        "option_number",
        *count_conditions,
        "n_voters",
        pct(F.col("yes_count"), F.col("n_voters")).alias("support_pct"),
        F.rank()
        .over(Window.partitionBy(VOTING_KEY).orderBy(F.desc("yes_count")))
        .alias("place"),
        "top_club",
    )
