"""Cluster each club into two factions with k-means, using the Gram matrix of its members' voting vectors."""

from collections.abc import Generator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.models import positions
from rollcall.models.products import MAX_CELLS_PER_TASK, solve_groups
from rollcall.operators.packing import (
    merge_bitmaps,
    split_by_member_attributes,
    unpack_bitmaps,
)
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import DOUBLE, INT, MEMBER_KEY, struct_of
from rollcall.sources.scratch import staging

_CLUB_KEY = ["term", "club"]
_FACTION_SCHEMA = struct_of(faction=INT, distance=DOUBLE)

# Number of initializations, one per leading principal axis. Approximate axes are sufficient for this.
_N_STARTS = 3
_START_TOLERANCE = 1e-3
# Relative gains below this threshold are treated as floating-point error.
_MIN_GAIN = 1e-9


def _centroid_distances(
    labels: np.ndarray,
    cluster_sums: np.ndarray,
    row_sums: np.ndarray,
    squared_lengths: np.ndarray,
) -> np.ndarray:
    """Return each member's squared distance to their own cluster's centroid and to the other centroid.

    ``cluster_sums`` sums each member's dot products over members where ``labels`` is True; ``row_sums`` over all members.
    """
    distances = [
        squared_lengths - 2 * sums / mask.sum() + sums[mask].sum() / mask.sum() ** 2
        for mask, sums in ((labels, cluster_sums), (~labels, row_sums - cluster_sums))
    ]
    return np.where(labels, distances, distances[::-1])


def _candidate_splits(
    labels: np.ndarray, distances: np.ndarray, squared_lengths: np.ndarray
) -> list[np.ndarray]:
    """Generate splits by reassigning the 1, 2, 4, ... members with the largest gain (Hartigan's criterion)."""
    own_size = np.where(labels, labels.sum(), (~labels).sum())
    other_size = len(labels) - own_size
    gains = distances[0] * own_size / (own_size - 1).clip(min=1) - distances[
        1
    ] * other_size / (other_size + 1)
    to_reassign = np.flatnonzero(gains > _MIN_GAIN * squared_lengths)
    rank = np.full(len(labels), np.inf)
    rank[to_reassign[np.argsort(-gains[to_reassign], kind="stable")]] = np.arange(
        len(to_reassign)
    )
    return [
        labels ^ (rank < 2**power) for power in range(len(to_reassign).bit_length())
    ]


def _two_means(
    squared_lengths: np.ndarray,
) -> Generator[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Greedily refine each initialization until convergence, then return the split with the lowest inertia."""
    n = len(squared_lengths)
    axes = yield from positions.principal_axes(
        squared_lengths, _N_STARTS, _START_TOLERANCE
    )
    candidates = list(enumerate(axes.directions.T > 0))
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    while candidates := [
        (run, labels) for run, labels in candidates if 0 < labels.sum() < n
    ]:
        row_sums, *candidate_sums = (
            yield np.column_stack(
                [np.ones(n, np.int64), *(labels for _, labels in candidates)]
            )
        ).T
        improved = set()
        for (run, labels), cluster_sums in zip(candidates, candidate_sums):
            distances = _centroid_distances(
                labels, cluster_sums, row_sums, squared_lengths
            )
            if run not in best or distances[0].sum() < best[run][1][0].sum():
                best[run] = labels, distances
                improved.add(run)
        candidates = [
            (run, split)
            for run in sorted(improved)
            for split in _candidate_splits(*best[run], squared_lengths)
        ]
    single_cluster = np.zeros(n, bool), np.zeros((2, n))
    labels, distances = min(
        best.values(), key=lambda solution: solution[1][0].sum(), default=single_cluster
    )
    return {
        "faction": (labels != labels[0]).astype(np.int32),
        "distance": distances[0].clip(min=0),
    }


def club_factions(
    choices: DataFrame,
    mps: DataFrame,
    min_size: int = 6,
    max_cells_in_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Assign voting members to faction 0 or 1 within each roster club that has at least ``min_size`` of them.

    ``distance`` is the squared distance to the faction's centroid. The smallest ``mp_id`` is in faction 0.
    ``max_cells_in_task`` only affects partitioning, not the result.
    """
    with staging(choices.sparkSession) as stage:
        choices = stage(positions.filter_yes_no(choices))
        voters = unpack_bitmaps(merge_bitmaps(choices, "term")).join(
            mps.select(*_CLUB_KEY, "mp_id").dropna().distinct(), MEMBER_KEY
        )
        eligible_clubs = (
            voters.groupBy(_CLUB_KEY).count().filter(F.col("count") >= min_size)
        )
        club_choices = split_by_member_attributes(
            choices, join_aggregate(voters, eligible_clubs, _CLUB_KEY, "left_semi")
        )
        products = positions.dot_products(stage(club_choices), _CLUB_KEY)
        factions = solve_groups(
            products, _CLUB_KEY, _two_means, _FACTION_SCHEMA, max_cells_in_task
        )
    return factions.select(*MEMBER_KEY, "club", "faction", "distance")
