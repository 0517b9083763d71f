"""Compute each club's party line and cohesion in each voting.

Nearly every analysis and every streaming batch needs these expressions, and building them takes
hundreds of JVM calls, so they are cached per set of rules.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import ABSENT, CHOICES, PRESENT, TIE, normalize_vote
from rollcall.functions.measures import (
    agrees_with,
    rounded_pct,
    rounded_pct_above,
    plurality_label,
)
from rollcall.operators.packing import (
    count_set_bits,
    repartition_by_voting_range,
    filter_and_repartition_votings,
)
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import GOLD_SCHEMAS, VOTING_KEY
from rollcall.sources.layout import spread


def filter_electronic_votings(
    voting_meta: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the voting headers whose kind matches ``rules.kind``."""
    return voting_meta.filter(F.col("kind") == rules.kind)


def semi_join_electronic_votings(
    df: DataFrame, voting_meta: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the rows of electronic votings. The semi-join is unaffected by duplicate headers."""
    return df.join(
        filter_electronic_votings(voting_meta, rules).select(VOTING_KEY),
        VOTING_KEY,
        "left_semi",
    )


def choice_count_columns() -> dict[str, Column]:
    """Map each choice to its count column."""
    return {choice: F.col(f"{choice.lower()}_count") for choice in CHOICES}


@cache
def _tally_aggregations(rules: Rules) -> dict[str, Column]:
    label = normalize_vote(F.col("vote"), rules.kept_labels)
    return {
        **{
            f"{choice.lower()}_count": count_set_bits(F.col("vote") == choice)
            for choice in CHOICES
        },
        "absent_count": count_set_bits(label == ABSENT),
        "present_count": count_set_bits(label == PRESENT),
        "total_count": count_set_bits(),
    }


@cache
def _party_line_column_steps(rules: Rules) -> tuple[dict[str, Column], ...]:
    """Build the ``withColumns`` steps that derive party lines from tallies. Later steps depend on earlier ones."""
    counts = choice_count_columns()
    voted, total, max_votes, leader = map(
        F.col, ("voted_count", "total_count", "max_votes", "leader")
    )
    base_cols = {
        "voted_count": sum(counts.values()),
        "max_votes": F.greatest(*counts.values()),
        "leader": plurality_label(counts),
    }
    metric_cols = {
        "other_count": total - voted - F.col("absent_count") - F.col("present_count"),
        "cohesion_voted": rounded_pct(max_votes, voted),
        "cohesion_all": rounded_pct(max_votes, total),
        "n_max_categories": sum(
            (count == max_votes).cast("int") for count in counts.values()
        ),
    }
    line_cols = {
        "party_line_simple": F.when(voted > 0, F.coalesce(leader, F.lit(TIE))),
        "party_line_strict": F.when(
            rounded_pct_above(max_votes, voted, rules.threshold), leader
        ),
    }
    return base_cols, metric_cols, line_cols


def _derive_party_lines(tallies: DataFrame, rules: Rules) -> DataFrame:
    return reduce(DataFrame.withColumns, _party_line_column_steps(rules), tallies).drop(
        "leader"
    )


def party_lines(
    electronic_ballots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute tallies, cohesion and party lines per voting and club. Unaffiliated members form one group.

    The simple line is the club's plurality choice, or TIE. That choice is also the strict line when
    its share of the cast ballots is above the threshold.
    """
    tallies = (
        spread(electronic_ballots, *VOTING_KEY)
        .groupBy(*VOTING_KEY, F.col("club").alias("club_at_vote"))
        .agg(*(tally.alias(name) for name, tally in _tally_aggregations(rules).items()))
    )
    return _derive_party_lines(tallies, rules).select(GOLD_SCHEMAS["party_lines"].names)


def _with_windowed_party_lines(
    packed: DataFrame, voting_key: Sequence[str], rules: Rules
) -> DataFrame:
    """Add the :func:`party_lines` columns to packed ballots, and flag one row per group with ``is_first``.

    A window avoids a second scan of the ballots. Its partitions are small: a few packed rows per
    64 members of one club in one voting.
    """
    club_window = Window.partitionBy(*voting_key, "club")
    tallies = {
        name: tally.over(club_window)
        for name, tally in _tally_aggregations(rules).items()
    }
    is_first = F.row_number().over(club_window.orderBy("club")) == 1
    return _derive_party_lines(
        packed.withColumns(tallies | {"is_first": is_first}), rules
    )


def mask_unaffiliated_lines(tallied: DataFrame) -> DataFrame:
    """Null out the tally and party line columns of :func:`with_tallies` for members without a club."""
    metric_names = [
        name
        for name in GOLD_SCHEMAS["party_lines"].names
        if name not in (*VOTING_KEY, "club_at_vote")
    ]
    masked_cols = {
        name: F.expr(f"if(club IS NULL, NULL, {name})") for name in metric_names
    }
    return tallied.withColumns(masked_cols).drop("is_first", "neighbourhood")


def with_party_lines_by_key(
    packed: DataFrame, voting_key: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add club tallies and party lines to packed ballots, using a window partitioned by ``voting_key`` and club."""
    return mask_unaffiliated_lines(
        _with_windowed_party_lines(packed, voting_key, rules)
    )


def with_tallies(
    electronic_ballots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add group tallies and lines to packed ballots, partitioned by ``neighbourhood`` for per-member aggregation."""
    return _with_windowed_party_lines(
        repartition_by_voting_range(electronic_ballots, whole_votings=True),
        ["neighbourhood", *VOTING_KEY],
        rules,
    )


def with_electronic_tallies(
    packed: DataFrame, voting_meta: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine :func:`semi_join_electronic_votings` and :func:`with_tallies` in a single shuffle of the ballots."""
    repartitioned = filter_and_repartition_votings(
        packed, filter_electronic_votings(voting_meta, rules)
    )
    return _with_windowed_party_lines(
        repartitioned, ["neighbourhood", *VOTING_KEY], rules
    )


def extract_party_lines(tallied: DataFrame) -> DataFrame:
    """Extract :func:`party_lines` from the result of :func:`with_tallies` without re-aggregating."""
    return (
        tallied.filter("is_first")
        .withColumnRenamed("club", "club_at_vote")
        .select(GOLD_SCHEMAS["party_lines"].names)
    )


def with_member_party_line(
    electronic_ballots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add club tallies and party lines to packed ballots, partitioned for per-member aggregation."""
    return mask_unaffiliated_lines(with_tallies(electronic_ballots, rules))


def filter_named_clubs(lines: DataFrame) -> DataFrame:
    """Keep the ``party_lines`` rows with a non-null club, renaming ``club_at_vote`` to ``club``."""
    return lines.withColumnRenamed("club_at_vote", "club").filter(
        F.col("club").isNotNull()
    )


@cache
def follows_line(kind: str = "strict") -> Column:
    """Check whether a ballot follows its club's ``simple`` or ``strict`` line; null if not comparable."""
    return agrees_with(F.col("vote"), F.col(f"party_line_{kind}"))


def filter_rebellions(ballots_with_lines: DataFrame) -> DataFrame:
    """Return the cast ballots that differ from their club's strict line, without unpacking them."""
    return ballots_with_lines.filter(~follows_line())
