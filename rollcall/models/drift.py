"""Estimate members' yearly positions on a common scale across consecutive terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import YES
from rollcall.models.positions import ideal_points, filter_yes_no
from rollcall.operators.cohesion import voting_days
from rollcall.operators.graphs import find_roots
from rollcall.operators.packing import (
    repartition_by_voting_range,
    unpack_bitmaps,
    unpack_with_members,
)
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import MEMBER_KEY, VOTING_KEY
from rollcall.sources.scratch import materialize

# Yearly estimates shrink towards the term estimate, which has the weight of one perfectly polarized voting.
_TERM_PRIOR_WEIGHT = 1.0
# Positions with variance below this threshold are treated as constant.
_MIN_VARIANCE = 1e-9


def _term_positions(choices: DataFrame, mps: DataFrame) -> DataFrame:
    """Return ideal points standardized per term (``z``). ``person_id`` is null if members of a term share it."""
    points = materialize(ideal_points(choices))
    term_sizes = points.groupBy("term").count()
    scaled = join_aggregate(points, term_sizes, ["term"]).select(
        *MEMBER_KEY, (F.col("position") * F.sqrt("count")).alias("z")
    )
    id_ranges = mps.groupBy("term", "person_id").agg(
        F.min("mp_id").alias("mp_id"), F.max("mp_id").alias("last_id")
    )
    return scaled.join(
        id_ranges.filter(F.col("mp_id") == F.col("last_id")).drop("last_id"),
        MEMBER_KEY,
        "left",
    )


def _yearly_positions(
    choices: DataFrame, voting_meta: DataFrame, members: DataFrame
) -> DataFrame:
    """Regress each voting's choices on ``z``, then estimate the best-fitting ``z`` per member and year."""
    signed = choices.withColumn(
        "sign", F.when(F.col("vote") == YES, 1.0).otherwise(-1.0)
    )
    fits = (
        unpack_with_members(signed, members.select(*MEMBER_KEY, "z"))
        .groupBy(VOTING_KEY)
        .agg(
            F.when(F.var_pop("z") > _MIN_VARIANCE, F.regr_slope("sign", "z")).alias(
                "slope"
            ),
            F.regr_intercept("sign", "z").alias("intercept"),
        )
    )
    slope = F.col("slope")
    regression_cols = {
        "year": F.year("day"),
        "pull": slope * (F.col("sign") - F.col("intercept")),
        "weight": slope * slope,
    }
    dated_fits = fits.join(voting_days(voting_meta), VOTING_KEY)
    yearly_totals = (
        unpack_bitmaps(
            repartition_by_voting_range(
                signed.join(dated_fits, VOTING_KEY).withColumns(regression_cols)
            )
        )
        .groupBy(*MEMBER_KEY, "year")
        .agg(
            F.count("*").alias("n_yes_no"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("pull", "weight")),
        )
    )
    estimate = (F.col("pull") + _TERM_PRIOR_WEIGHT * F.col("z")) / (
        F.col("weight") + _TERM_PRIOR_WEIGHT
    )
    return yearly_totals.join(members, MEMBER_KEY).withColumn("z", estimate)


def _align_term_scales(
    members: DataFrame, min_bridge_members: int, min_correlation: float
) -> DataFrame:
    """Return each term's reference term (``scale_term``) and the affine transform (``gain``, ``shift``) to its scale."""
    previous_term = members.select(
        (F.col("term") + 1).alias("term"), "person_id", F.col("z").alias("before")
    )
    bridge_members = members.join(previous_term, ["term", "person_id"]).groupBy("term")
    correlation = F.try_divide(
        F.covar_pop("z", "before"), F.stddev_pop("z") * F.stddev_pop("before")
    )
    slope = F.signum(correlation) * F.try_divide(
        F.stddev_pop("before"), F.stddev_pop("z")
    )
    is_reliable = (
        (F.count("*") >= min_bridge_members)
        & (F.least(F.var_pop("z"), F.var_pop("before")) > _MIN_VARIANCE)
        & (F.abs(correlation) >= min_correlation)
    )
    links = bridge_members.agg(
        slope.alias("slope"),
        (F.avg("before") - slope * F.avg("z")).alias("offset"),
        is_reliable.alias("is_firm"),
    )
    terms = (
        members.select("term").distinct().join(links.filter("is_firm"), "term", "left")
    )
    chains = terms.withColumns(
        {"node": F.col("term"), "parent": F.when(F.col("is_firm"), F.col("term") - 1)}
    )
    cumulative_window = Window.partitionBy("root").orderBy("term")
    return (
        find_roots(chains.fillna({"slope": 1.0, "offset": 0.0}))
        .withColumn("gain", F.product("slope").over(cumulative_window))
        .withColumn(
            "shift",
            F.sum(F.col("offset") * F.col("gain") / F.col("slope")).over(
                cumulative_window
            ),
        )
        .select("term", F.col("root").alias("scale_term"), "gain", "shift")
    )


def ideal_point_drift(
    choices: DataFrame,
    voting_meta: DataFrame,
    mps: DataFrame,
    min_bridge_members: int = 5,
    min_correlation: float = 0.5,
) -> DataFrame:
    """Compute each member's ``position`` for every year they voted, and the ``drift`` since the previous such year.

    Each term's axis is reflected, scaled and shifted to preserve the mean and standard deviation of its bridge
    members (those who also served in the previous term). Positions with the same ``scale_term`` are therefore
    comparable, in standard deviations of that term. A term starts a new scale if it has too few bridge
    members or if their positions in the two terms are weakly correlated.
    """
    choices = materialize(filter_yes_no(choices))
    members = materialize(_term_positions(choices, mps))
    scales = _align_term_scales(members, min_bridge_members, min_correlation)
    yearly_positions = join_aggregate(
        _yearly_positions(choices, voting_meta, members), scales, ["term"]
    )
    position = F.col("gain") * F.col("z") + F.col("shift")
    person_key = F.coalesce("person_id", F.concat_ws("/", *MEMBER_KEY))
    person_window = Window.partitionBy("scale_term", person_key).orderBy("term", "year")
    return yearly_positions.select(
        *MEMBER_KEY,
        "year",
        "person_id",
        "scale_term",
        "n_yes_no",
        position.alias("position"),
        (position - F.lag(position).over(person_window)).alias("drift"),
    )
