"""Mergeable HyperLogLog sketches for approximate distinct counts of voters and person-days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import is_cast
from rollcall.operators.cohesion import voting_days
from rollcall.operators.packing import pack_bitmaps, merge_bitmaps, unpack_bitmaps
from rollcall.schemas import BALLOT_KEY, MEMBER_KEY, VOTING_KEY

# 2**14 registers give a standard error of about 0.8 percent in 16 kB.
_HLL_LG_CONFIG_K = 14


def build_yearly_sketches(
    ballots: DataFrame, voting_meta: DataFrame, mps: DataFrame
) -> DataFrame:
    """Build two sketches per year: the people who cast a ballot, and the person-days on which they did."""
    voters = pack_bitmaps(ballots.filter(is_cast(F.col("vote"))).select(BALLOT_KEY))
    member_days = unpack_bitmaps(
        merge_bitmaps(voters.join(voting_days(voting_meta), VOTING_KEY), "term", "day")
    )
    person_hashes = mps.select(
        *MEMBER_KEY, F.xxhash64("person_id").alias("person")
    ).distinct()
    return (
        member_days.join(person_hashes, MEMBER_KEY)
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.hll_sketch_agg("person", _HLL_LG_CONFIG_K).alias("people"),
            F.hll_sketch_agg(F.xxhash64("person", "day"), _HLL_LG_CONFIG_K).alias(
                "person_days"
            ),
        )
    )


def _distinct_count_estimates() -> list[Column]:
    return [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in ("people", "person_days")
    ]


def estimate_year_range(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate the distinct people and person-days over an inclusive range of years, as a single row."""
    return sketches.filter(F.col("year").between(first_year, last_year)).agg(
        *_distinct_count_estimates()
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct people and person-days for each year and overall (period ``all``)."""
    yearly_estimates = sketches.groupBy(
        F.format_string("%04d", "year").alias("period")
    ).agg(*_distinct_count_estimates())
    return yearly_estimates.unionByName(
        sketches.agg(F.lit("all").alias("period"), *_distinct_count_estimates())
    )
