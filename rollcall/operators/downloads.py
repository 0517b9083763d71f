"""Reconcile the source listings with the files landed in the raw folder.

All listing rows are combined and deduplicated. Paths must match exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_values import with_parsed_root
from rollcall.functions.paths import ROSTER, VOTING, landing_path, resource
from rollcall.schemas import SITTING_KEY, VOTING_KEY


def _flatten_listings(listings: DataFrame) -> DataFrame:
    """Return one row per listed term roster and voting, plus sittings without a voting, whose ``file_path`` is null."""
    sittings = listings.select("term", F.inline("proceedings")).filter(
        F.col("number").isNotNull()
    )
    votings = sittings.select(
        F.lit(VOTING).alias("doc_type"),
        "term",
        F.col("number").alias("sitting"),
        F.explode_outer("votings.voting_number").alias("vote_id"),
    )
    rosters = listings.select(F.lit(ROSTER).alias("doc_type"), "term")
    is_document = (F.col("doc_type") == ROSTER) | F.col("vote_id").isNotNull()
    listed = votings.unionByName(rosters, allowMissingColumns=True).distinct()
    return listed.select(F.when(is_document, landing_path()).alias("file_path"), "*")


def _listings_with_landed_flag(
    listings: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Return the rows of :func:`_flatten_listings` with a boolean ``landed`` column."""
    listed = _flatten_listings(listings)
    landed = landed_files.select("file_path", F.lit(True).alias("landed"))
    # Exclude null join keys to avoid skew: they would all hash to the same partition.
    documents = listed.filter(F.col("file_path").isNotNull()).join(
        landed, "file_path", "left"
    )
    empty_sittings = listed.filter(F.col("file_path").isNull())
    return documents.unionByName(empty_sittings, allowMissingColumns=True).fillna(
        False, "landed"
    )


def expected_documents(listings: DataFrame) -> DataFrame:
    """Return one roster per listed term and one document per listed voting, each with its path and source address."""
    return (
        _flatten_listings(listings)
        .filter(F.col("file_path").isNotNull())
        .withColumn("resource", resource())
    )


def pending_documents(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the expected documents that have not landed. Only existence is checked, so empty files count as landed."""
    return expected_documents(listings).join(
        landed_files.select("file_path"), "file_path", "left_anti"
    )


def document_manifest(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Classify each expected or landed path as ``missing``, ``unexpected``, ``empty`` or ``landed``."""
    paths = expected_documents(listings).join(
        landed_files.select("file_path", "size_bytes"), "file_path", "full"
    )
    status = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("doc_type").isNull(), "unexpected")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("landed")
    )
    return paths.select(
        "file_path", "doc_type", *VOTING_KEY, status.alias("status"), "size_bytes"
    )


def download_progress(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Count the voting documents to skip and to fetch for each listed sitting."""
    return (
        _listings_with_landed_flag(listings, landed_files)
        .filter(F.col("doc_type") == VOTING)
        .groupBy(SITTING_KEY)
        .agg(
            F.count("vote_id").alias("n_listed"),
            F.count_if("landed").alias("n_skipped"),
        )
        .withColumn("n_to_fetch", F.col("n_listed") - F.col("n_skipped"))
    )


def run_progress(
    listings: DataFrame,
    requested: DataFrame,
    failed_requests: DataFrame,
    stored_files: DataFrame,
) -> DataFrame:
    """Count document outcomes per listed roster and sitting for a download run of the ``requested`` documents.

    ``n_entries`` counts the members or ballots in the fetched documents, as read from ``stored_files``.
    """
    array_path = F.when(F.col("doc_type") == ROSTER, "$").otherwise("$.votes")
    n_entries = F.zeroifnull(
        F.array_size(F.try_variant_get("root", array_path, "array<struct<>>"))
    ).alias("n_entries")
    fetched = with_parsed_root(
        stored_files.join(requested, "file_path", "left_semi")
    ).select("file_path", n_entries)
    outcomes = (
        requested.select("file_path")
        .join(
            failed_requests.select("file_path", F.lit("unanswered").alias("outcome")),
            "file_path",
            "left",
        )
        .join(fetched, "file_path", "left")
        .withColumn(
            "outcome",
            F.coalesce(
                "outcome", F.when(F.isnull("n_entries"), "invalid").otherwise("fetched")
            ),
        )
    )
    listed = _flatten_listings(listings)
    documents = (
        listed.filter(F.isnotnull("file_path"))
        .join(outcomes, "file_path", "left")
        .fillna("skipped", "outcome")
    )
    statuses = ("skipped", "unanswered", "invalid", "fetched")
    return (
        documents.unionByName(
            listed.filter(F.isnull("file_path")), allowMissingColumns=True
        )
        .groupBy("doc_type", *SITTING_KEY)
        .agg(
            F.count("outcome").alias("n_listed"),
            *(
                F.count_if(F.col("outcome") == status).alias(f"n_{status}")
                for status in statuses
            ),
            F.zeroifnull(F.sum("n_entries")).alias("n_entries"),
        )
    )


def term_ingest_summary(
    listings: DataFrame, landed_files: DataFrame, members: DataFrame
) -> DataFrame:
    """Summarize ingestion per listed term: stored members, listed sittings and votings, and landed documents."""
    is_roster = F.col("doc_type") == ROSTER
    metrics = {
        "n_proceedings": F.count_distinct("sitting"),
        "n_votings": F.count("vote_id"),
        "n_landed": F.count_if(F.col("landed") & ~is_roster),
        "roster_landed": F.bool_or(F.col("landed") & is_roster),
    }
    by_term = _listings_with_landed_flag(listings, landed_files).groupBy("term")
    terms = by_term.agg(*(metric.alias(name) for name, metric in metrics.items()))
    roster_sizes = members.groupBy("term").agg(
        F.count_distinct("mp_id").alias("n_members")
    )
    return (
        terms.join(roster_sizes, "term", "left")
        .fillna(0, "n_members")
        .select("term", "n_members", *metrics)
    )
