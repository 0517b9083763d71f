"""Compare each club's seat share with its Banzhaf voting power."""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schemas import VOTING_KEY


def _coalition_weight_distribution(
    weight_counts: Mapping[int, int], max_weight: int
) -> np.ndarray:
    """Return the share of coalitions at each total weight up to ``max_weight``, given player counts by weight."""
    (weight, n), *remaining = Counter(weight_counts).most_common() or [(1, 0)]
    # Use the binomial distribution for the most common weight to avoid one convolution step per player.
    log_coefficients = np.concatenate(
        [[0.0], np.cumsum(np.log(np.arange(n, 0, -1) / np.arange(1, n + 1)))]
    )
    binomial = np.exp(log_coefficients - log_coefficients.max())
    shares = np.zeros(max(max_weight, weight * n) + 1)
    shares[: weight * n + 1 : weight] = binomial / binomial.sum()
    shares = shares[: max_weight + 1]
    for weight, n in remaining:
        for _ in range(n):
            shares[weight:] += shares[:-weight].copy()
            shares /= 2
    return shares


def compute_banzhaf_powers(
    club_seats: Sequence[int], n_independents: int
) -> list[float]:
    """Return each club's Banzhaf power: the share of other players' coalitions that it turns from losing to winning.

    A coalition wins with more than half of the seats, and each independent is a separate player.
    """
    weight_counts = Counter(club_seats) + Counter({1: n_independents})
    max_losing_weight = (sum(club_seats) + n_independents) // 2
    other_players = {seats: weight_counts - Counter([seats]) for seats in club_seats}
    powers = {
        seats: float(
            _coalition_weight_distribution(counts, max_losing_weight)[-seats:].sum()
        )
        for seats, counts in other_players.items()
    }
    return [powers[seats] for seats in club_seats]


def _compute_banzhaf_batch(club_seats: pa.Array, n_independents: pa.Array) -> pa.Array:
    seat_allocations = list(
        zip(map(tuple, club_seats.to_pylist()), n_independents.to_pylist())
    )
    powers = {
        allocation: compute_banzhaf_powers(*allocation)
        for allocation in set(seat_allocations)
    }
    return pa.array(
        [powers[allocation] for allocation in seat_allocations], pa.list_(pa.float64())
    )


def compute_club_voting_power(party_lines: DataFrame) -> DataFrame:
    """Compute the pivotal voting count, mean seat share and mean Banzhaf power per term and club.

    A club is pivotal if swapping its YES and NO ballots would change whether YES outnumbers NO. Its seat count
    in a voting is its number of ballots with any label. Coalitions are counted by weight, never enumerated.
    """
    club = F.col("club_at_vote")
    seats = F.col("total_count")
    net_yes = F.col("yes_count") - F.col("no_count")
    club_stats = F.struct(
        seats.alias("seats"), club.alias("club"), net_yes.alias("lead")
    )
    votings = party_lines.groupBy(VOTING_KEY).agg(
        F.sort_array(F.collect_list(F.when(club.isNotNull(), club_stats))).alias(
            "clubs"
        ),
        F.sum(F.when(club.isNull(), seats).otherwise(0)).alias("n_independents"),
        F.sum(seats).alias("seats"),
        F.sum(net_yes).alias("lead"),
    )
    powers = F.arrow_udf(_compute_banzhaf_batch, "array<double>")(
        "clubs.seats", "n_independents"
    )
    votings_with_power = votings.withColumn("power", powers)
    club_votings = votings_with_power.select(
        "term", "seats", "lead", F.inline(F.arrays_zip("clubs", "power"))
    )
    is_pivotal = (F.col("lead") > 0) != (F.col("lead") - 2 * F.col("clubs.lead") > 0)
    return club_votings.groupBy("term", "clubs.club").agg(
        F.count("*").alias("n_votings"),
        F.count_if(is_pivotal).alias("n_pivotal"),
        F.avg(F.col("clubs.seats") / F.col("seats")).alias("mean_seat_share"),
        F.avg("power").alias("mean_power"),
    )
