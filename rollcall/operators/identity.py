"""Track people and clubs across terms, and detect identity hash collisions and split identities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.measures import pct
from rollcall.functions.names import deletion_variants, name_key
from rollcall.operators.graphs import connected_components, find_roots
from rollcall.operators.skew import top_k_per_group, join_aggregate
from rollcall.schemas import MEMBER_KEY
from rollcall.sources.scratch import materialize

MAX_SURNAME_EDITS = 2

# Only records that match on these columns can refer to the same person.
_BLOCKING_KEY = ["birth_date", "given_name"]
# Surnames are compared pairwise in blocks up to this size, and joined on deletion variants in larger ones.
_SMALL_BLOCK_THRESHOLD = 16
# The number of variants is quadratic in surname length, so longer surnames share one join key.
_LONG_SURNAME_THRESHOLD = 40


def name_keys(mps: DataFrame) -> DataFrame:
    """Return each member's identity hash and the three values it is derived from."""
    return mps.select(
        *MEMBER_KEY,
        name_key(F.col("first_name")).alias("first_name_key"),
        name_key(F.col("last_name")).alias("last_name_key"),
        "birth_date",
        "person_id",
    ).distinct()


def identity_collisions(mps: DataFrame) -> DataFrame:
    """Find identity hashes shared by multiple members in the same term, whose statistics would be merged."""
    members = mps.select(*MEMBER_KEY, "person_id", "birth_location").distinct()
    by_identity = members.groupBy("term", "person_id").agg(
        F.count("*").alias("n_members"),
        F.sort_array(F.collect_list("mp_id")).alias("mp_ids"),
        F.array_size(F.collect_set("birth_location"))
        .cast("bigint")
        .alias("n_birth_locations"),
    )
    return by_identity.filter(F.col("n_members") > 1)


def _normalize_name_keys(mps: DataFrame) -> DataFrame:
    """Remove spaces from both name keys and drop roster rows with a null blocking key or surname."""

    def normalize_name(column: str) -> Column:
        return F.nullif(F.replace(name_key(F.col(column)), F.lit(" ")), F.lit(""))

    normalized = mps.withColumns(
        {
            "given_name": normalize_name("first_name"),
            "surname": normalize_name("last_name"),
        }
    )
    records = materialize(
        normalized.select(
            *_BLOCKING_KEY, "surname", "person_id", "birth_location", "term"
        )
    )
    return records.dropna(subset=[*_BLOCKING_KEY, "surname"])


def _aggregate_identities(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per identity and ``extra_keys``. ``only_term`` is null if it appears in multiple terms."""
    only_term = F.when(F.min("term") == F.max("term"), F.min("term"))
    return records.groupBy(*_BLOCKING_KEY, "surname", "person_id", *extra_keys).agg(
        only_term.alias("only_term")
    )


def _match_identities(identities: DataFrame, join_key: str) -> DataFrame:
    """Return identity pairs that match on the blocking key and ``join_key`` and have rows in different terms."""
    person = F.struct("person_id", "surname", "only_term")
    left, right = (
        identities.select(*_BLOCKING_KEY, join_key, person.alias(side))
        for side in ("a", "b")
    )
    same_term_only = (F.col("a.only_term") == F.col("b.only_term")).eqNullSafe(True)
    pairs = left.join(right, [*_BLOCKING_KEY, join_key]).filter(
        (F.col("a.person_id") < F.col("b.person_id")) & ~same_term_only
    )
    return pairs.select(
        F.col("a.person_id").alias("person_a"),
        F.col("b.person_id").alias("person_b"),
        F.levenshtein("a.surname", "b.surname").alias("surname_distance"),
    )


def _match_similar_surnames(records: DataFrame) -> DataFrame:
    """Fuzzy-match surnames, avoiding an all-pairs comparison in large blocks such as that of a placeholder birth date."""
    identities = _aggregate_identities(records)
    candidate_blocks = (
        identities.groupBy(_BLOCKING_KEY).count().filter(F.col("count") > 1)
    )
    length = F.length("surname")
    wildcard = F.lit(["*"])
    empty_array = F.array().cast("array<string>")
    variant_keys = F.concat(
        F.when(
            length <= _LONG_SURNAME_THRESHOLD,
            deletion_variants(F.col("surname"), MAX_SURNAME_EDITS),
        ).otherwise(empty_array),
        F.when(
            length > _LONG_SURNAME_THRESHOLD - MAX_SURNAME_EDITS, wildcard
        ).otherwise(empty_array),
    )
    join_keys = F.when(F.col("count") <= _SMALL_BLOCK_THRESHOLD, wildcard).otherwise(
        variant_keys
    )
    indexed = join_aggregate(identities, candidate_blocks, _BLOCKING_KEY).withColumn(
        "variant", F.explode(join_keys)
    )
    return _match_identities(indexed, "variant").filter(
        F.col("surname_distance") <= MAX_SURNAME_EDITS
    )


def identity_candidates(mps: DataFrame) -> DataFrame:
    """Find pairs of identity hashes that likely refer to one person, split by a typo, spacing or a surname change.

    Candidates have rows in different terms with the same first name and birth date, and either
    a similar surname or the same birthplace.
    """
    records = _normalize_name_keys(mps)
    birthplace_matches = _match_identities(
        _aggregate_identities(records, "birth_location"), "birth_location"
    )
    return _match_similar_surnames(records).unionByName(birthplace_matches).distinct()


def _birthplace_edges(records: DataFrame) -> DataFrame:
    """Build star-graph edges, one per person, that give the same components as pairwise birthplace matching.

    If the people sharing a block and birthplace span at least two terms, each matches someone in
    another term, so they all belong to one connected component.
    """
    birthplace_key = [*_BLOCKING_KEY, "birth_location"]
    hubs = records.groupBy(birthplace_key).agg(
        F.min("person_id").alias("hub"),
        (F.min("term") < F.max("term")).alias("spans_terms"),
    )
    edges = join_aggregate(records, hubs.filter("spans_terms"), birthplace_key)
    return edges.filter(F.col("hub") != F.col("person_id")).select("hub", "person_id")


def identity_clusters(mps: DataFrame) -> DataFrame:
    """Assign the same ``cluster_id`` to identity hashes that are transitively linked by :func:`identity_candidates`."""
    records = _normalize_name_keys(mps)
    edges = (
        _match_similar_surnames(records)
        .select("person_a", "person_b")
        .union(_birthplace_edges(records))
    )
    components = connected_components(
        edges.distinct().toDF("a", "b")
    ).withColumnRenamed("node", "person_id")
    person_terms = materialize(
        mps.select("person_id", "term")
        .join(components, "person_id", "left")
        .select(
            "person_id",
            F.coalesce("component", "person_id").alias("cluster_id"),
            "term",
        )
    )
    cluster_sizes = person_terms.groupBy("cluster_id").agg(
        F.count_distinct("person_id").alias("n_aliases"),
        F.count_distinct("term").alias("n_terms"),
    )
    identities = join_aggregate(
        person_terms.drop("term").distinct(), cluster_sizes, ["cluster_id"]
    )
    return identities.select("person_id", "cluster_id", "n_aliases", "n_terms")


def _shift_to_next_term(df: DataFrame) -> DataFrame:
    return df.withColumn("term", F.col("term") + 1)


def term_turnover(mps: DataFrame) -> DataFrame:
    """Count the returning, new and departed people for each term that has a preceding term."""
    person_terms = mps.select("term", "person_id")
    current = person_terms.withColumn("sits", F.lit(True))
    previous = _shift_to_next_term(person_terms).withColumn("sat", F.lit(True))
    term_counts = (
        current.unionByName(previous, allowMissingColumns=True)
        .groupBy("term", "person_id")
        .agg(F.bool_or("sits").alias("sits"), F.bool_or("sat").alias("sat"))
        .groupBy("term")
        .agg(
            F.count_if("sits").alias("n_people"),
            F.count_if("sat").alias("n_before"),
            F.count_if(F.col("sits") & F.col("sat")).alias("n_returning"),
        )
    )
    n_current = F.col("n_people")
    n_previous = F.col("n_before")
    n_returning = F.col("n_returning")
    return term_counts.filter((n_current > 0) & (n_previous > 0)).select(
        "term",
        n_current,
        n_returning,
        (n_current - n_returning).alias("n_new"),
        (n_previous - n_returning).alias("n_departed"),
        pct(n_returning, n_previous).alias("retention_pct"),
    )


def club_lineage(mps: DataFrame) -> DataFrame:
    """Trace each club to its origin. A club's parent is the previous term's club with the largest membership overlap."""
    memberships = materialize(
        mps.select("term", "club", "person_id").dropna().distinct()
    )
    previous = _shift_to_next_term(memberships).withColumnRenamed("club", "parent_club")
    overlaps = (
        memberships.join(previous, ["term", "person_id"])
        .groupBy("term", "club", "parent_club")
        .count()
    )
    parents = top_k_per_group(
        overlaps, ["term", "club"], [F.desc("count"), "parent_club"]
    )
    clubs = (
        memberships.select("term", "club")
        .distinct()
        .join(parents, ["term", "club"], "left")
    )
    parent = F.struct(
        (F.col("term") - 1).alias("term"), F.col("parent_club").alias("club")
    )
    forest = clubs.withColumns(
        {
            "node": F.struct("term", "club"),
            "parent": F.when(F.isnotnull("parent_club"), parent),
        }
    )
    return find_roots(forest).select(
        "term",
        "club",
        "parent_club",
        F.zeroifnull("count").alias("n_shared"),
        F.col("root.term").alias("origin_term"),
        F.col("root.club").alias("origin_club"),
        (F.col("term") - F.col("root.term")).cast("int").alias("depth"),
    )
