"""Mirror the web source into a raw store."""

import logging
import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import to_utc_ntz
from rollcall.functions.json_values import parse_json_value
from rollcall.functions.paths import SITTINGS_RESOURCE, TERMS_RESOURCE, VOTINGS_RESOURCE
from rollcall.operators.downloads import pending_documents, run_progress
from rollcall.plans.landing import plan_downloads, store_documents
from rollcall.schemas import BIGINT, INPUT_SCHEMAS, array_of
from rollcall.sources import files
from rollcall.sources.inputs import read_input
from rollcall.sources.raw import RawStore
from rollcall.sources.remote import MirrorSource, RemoteSource
from rollcall.sources.scratch import Stage, materialize, staging

logger = logging.getLogger(__name__)


class DownloadReport(NamedTuple):
    """Result of a download run: outcomes per roster and sitting, and the documents still missing."""

    progress: DataFrame
    missing: DataFrame


class ListingError(RuntimeError):
    """Raised when the source returns no valid listing, so the documents to fetch cannot be determined."""


def _fetch_listing_numbers(
    requests: DataFrame, field: str, source: RemoteSource, stage: Stage
) -> DataFrame:
    """Fetch one listing per request and extract each element's ``field`` into a ``numbers`` array column."""
    elements = parse_json_value(F.col("json_text"), array_of(**{field: BIGINT}))["root"]
    responses = stage(
        source.fetch(requests).withColumn("numbers", elements[field]).drop("json_text")
    )
    failure = responses.filter(F.isnull("numbers")).first()
    if failure is not None:
        raise ListingError(
            f"cannot list {failure.resource}: {failure.error or 'the answer is no JSON array'}"
        )
    return responses


def fetch_listings(spark: SparkSession, source: RemoteSource) -> DataFrame:
    """Fetch the source's current index as a ``listings`` table, with one row per term and one per sitting."""
    with staging(spark) as stage:
        index = _fetch_listing_numbers(
            spark.range(1).select(F.lit(TERMS_RESOURCE).alias("resource")),
            "num",
            source,
            stage,
        )
        terms = index.select(F.explode("numbers").alias("term")).dropna().distinct()
        term_requests = terms.withColumn(
            "resource", F.format_string(SITTINGS_RESOURCE, "term")
        )
        sittings = _fetch_listing_numbers(term_requests, "number", source, stage)
        sitting_requests = (
            sittings.select("term", F.explode("numbers").alias("number"))
            .dropna()
            .distinct()
            .withColumn("resource", F.format_string(VOTINGS_RESOURCE, "term", "number"))
        )
        votings = F.transform(
            "numbers", lambda number: F.struct(number.alias("voting_number"))
        ).alias("votings")
        proceedings = _fetch_listing_numbers(
            sitting_requests, "votingNumber", source, stage
        ).select("term", F.array(F.struct("number", votings)).alias("proceedings"))
        listings = proceedings.unionByName(terms, allowMissingColumns=True).withColumn(
            "listed_at", to_utc_ntz(F.now())
        )
        return materialize(listings.to(INPUT_SCHEMAS["listings"]))


def _record(
    raw_dir: str, table_name: str, df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Append rows with new keys to the input table ``table_name`` in ``raw_dir`` and return the full table."""
    spark = df.sparkSession
    folder = f"{raw_dir}/{table_name}.parquet"
    files.make_folder(spark, folder)
    existing_keys = read_input(spark, raw_dir, table_name).select(
        F.struct(*key_cols).alias("known")
    )
    new_rows = df.to(INPUT_SCHEMAS[table_name]).join(
        existing_keys, F.struct(*key_cols) == F.col("known"), "left_anti"
    )
    new_rows.write.options(**files.isolated_write_options()).parquet(
        folder, mode="append"
    )
    return read_input(spark, raw_dir, table_name)


def _record_landed(store: RawStore, landed_elsewhere: DataFrame | None) -> DataFrame:
    landed = store.read().select(
        "file_path", F.octet_length("json_text").alias("size_bytes"), "landed_at"
    )
    if landed_elsewhere is not None:
        landed = landed.join(landed_elsewhere, "file_path", "left_anti").unionByName(
            landed_elsewhere
        )
    return _record(store.folder, "landed_files", landed, ["file_path"])


def download(
    spark: SparkSession,
    source: RemoteSource | MirrorSource,
    raw_dir: str,
    documents_per_step: int | None = 5000,
    landed_elsewhere: DataFrame | None = None,
) -> DownloadReport:
    """Fetch every listed document that is not already in the store at ``raw_dir`` or in ``landed_elsewhere``.

    Documents are written in batches of roughly ``documents_per_step`` (a single batch if None), so an
    interruption loses at most one batch of requests. Failed requests go to ``errors`` and invalid JSON to
    ``invalid``; both are retried on the next run. ``listings.parquet`` and ``landed_files.parquet`` are also
    maintained in ``raw_dir`` for the progress queries.
    """
    store = RawStore(spark, raw_dir)
    listings = (
        source.listings
        if isinstance(source, MirrorSource)
        else fetch_listings(spark, source)
    )
    _record(raw_dir, "listings", listings, ["term", "proceedings"])
    plan = materialize(
        pending_documents(listings, _record_landed(store, landed_elsewhere))
    )
    n_batches = (
        math.ceil(plan.count() / documents_per_step) if documents_per_step else 1
    )
    errors_dir = f"{raw_dir}/errors/{uuid.uuid4().hex}"
    files.make_folder(spark, errors_dir)
    for batch_index in range(n_batches):
        with staging(spark) as stage:
            requests = plan.filter(
                F.pmod(F.xxhash64("term", "sitting"), F.lit(n_batches)) == batch_index
            )
            fetched = stage(
                source.fetch(requests).withColumn("landed_at", to_utc_ntz(F.now()))
            )
            fetched.filter(F.isnotnull("error")).write.json(errors_dir, mode="append")
            store_documents(fetched.filter(F.isnull("error")), store)
        logger.info("finished step %d of %d", batch_index + 1, n_batches)
    failed_requests = spark.read.schema("file_path string").json(errors_dir)
    progress = materialize(
        run_progress(listings, plan, failed_requests, store.read(terms=plan))
    )
    missing = plan_downloads(
        listings, _record_landed(store, landed_elsewhere), f"{raw_dir}/plan"
    )
    return DownloadReport(progress, missing)
