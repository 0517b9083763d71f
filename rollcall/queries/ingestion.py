"""Queries for downloads and raw layer ingestion."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import documents, downloads, inspection, silver
from rollcall.plans import download, landing
from rollcall.sources.inputs import read_input
from rollcall.sources.raw import Delivery, RawStore
from rollcall.sources.remote import MirrorSource
from rollcall.sources.scratch import create_scratch_folder


def _read_listings_and_landed_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "listings"), read_input(
        spark, data_dir, "landed_files"
    )


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of source documents that have not landed yet."""
    return landing.plan_downloads(
        *_read_listings_and_landed_files(spark, data_dir),
        create_scratch_folder(spark, "download-plan")
    )


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voting documents that a download would skip and fetch, per sitting."""
    return downloads.download_progress(
        *_read_listings_and_landed_files(spark, data_dir)
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every listed or landed path as landed, missing, empty or unexpected."""
    return downloads.document_manifest(
        *_read_listings_and_landed_files(spark, data_dir)
    )


def term_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-term summary of members, source listings and ingestion progress."""
    if RawStore(spark, data_dir).exists():
        rosters = documents.parse_rosters(Delivery.open(spark, data_dir).roster_files)
        members = silver.extract_members(documents.get_latest_valid_files(rosters))
    else:
        members = read_input(spark, data_dir, "members")
    return downloads.term_ingest_summary(
        *_read_listings_and_landed_files(spark, data_dir), members
    )


def run_download(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Download pending documents from a mirror backed by the input tables, and count the outcomes per sitting."""
    listings, landed = _read_listings_and_landed_files(spark, data_dir)
    source = MirrorSource(listings, Delivery.from_tables(spark, data_dir))
    raw_dir = store_dir or create_scratch_folder(spark, "raw")
    return download.download(
        spark, source, raw_dir, documents_per_step=None, landed_elsewhere=landed
    ).progress


def land_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid delivered documents that have not landed yet to a raw store."""
    store = RawStore(spark, create_scratch_folder(spark, "raw"))
    landing.land_documents(
        Delivery.from_tables(spark, data_dir),
        store,
        read_input(spark, data_dir, "landed_files"),
    )
    return store.read().select("doc_type", "file_path", "term", "json_text")


def extract_ballot_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and write the ballot array of every voting file that has one."""
    voting_files = read_input(spark, data_dir, "voting_files")
    return landing.extract_ballot_arrays(
        voting_files, create_scratch_folder(spark, "ballot-arrays")
    )


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each voting file contains ballots, has none or is unusable JSON."""
    return inspection.parse_ballot_arrays(
        read_input(spark, data_dir, "voting_files")
    ).select("file_path", "status")


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types found in the raw files."""
    delivery = Delivery.open(spark, data_dir)
    return inspection.profile_raw_fields(delivery.roster_files, delivery.voting_files)
