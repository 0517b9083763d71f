"""Raw layer jobs: plan downloads, store delivered documents and extract ballot arrays."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_values import unescape_non_ascii, with_parsed_root
from rollcall.functions.paths import file_term
from rollcall.operators.documents import unreadable_reason
from rollcall.operators.downloads import pending_documents
from rollcall.operators.inspection import PROCESSED, parse_ballot_arrays
from rollcall.plans.publishing import publish_json, publish_parquet
from rollcall.plans.screening import read_quarantine, write_quarantine
from rollcall.schemas import QUARANTINE_SCHEMA, struct_of
from rollcall.session import SMALL_ARROW_BATCH_SETTINGS, temporary_settings
from rollcall.sources import files
from rollcall.sources.raw import Delivery, RawStore
from rollcall.sources.scratch import staging


def plan_downloads(
    listings: DataFrame, landed_files: DataFrame, plan_dir: str
) -> DataFrame:
    """Write the list of pending documents, overwriting any previous plan, and read it back."""
    return publish_parquet(pending_documents(listings, landed_files), plan_dir)


def store_documents(documents: DataFrame, store: RawStore) -> None:
    """Append new documents to the store and quarantine invalid JSON in its ``invalid`` folder.

    Records that are already quarantined are not written again.
    """
    invalid_dir = f"{store.folder}/invalid"
    files.make_folder(store.spark, invalid_dir)
    with staging(store.spark) as stage:
        parsed = stage(with_parsed_root(documents, struct_of()).drop("root"))
        is_valid = F.col("root_type").isNotNull()
        quarantine_cols = {
            "entry_index": F.lit(None),
            "reason": unreadable_reason(),
            "raw_text": F.col("json_text"),
        }
        rejects = (
            parsed.filter(~is_valid).withColumns(quarantine_cols).to(QUARANTINE_SCHEMA)
        )
        new_rejects = rejects.subtract(read_quarantine(store.spark, invalid_dir))
        write_quarantine(new_rejects, f"{invalid_dir}/{uuid.uuid4().hex}")
        store.append(
            parsed.filter(is_valid).withColumn(
                "json_text", unescape_non_ascii(F.col("json_text"))
            )
        )


def land_documents(
    delivery: Delivery, store: RawStore, landed_files: DataFrame | None = None
) -> None:
    """Store the delivered documents that are not already in the store or in ``landed_files``.

    Landed documents are never overwritten, so the job is idempotent and can be restarted at any point.
    """
    new_docs = delivery.documents().withColumn("term", file_term(F.col("file_path")))
    if store.exists():
        existing_docs = store.read(terms=new_docs)
        new_docs = new_docs.join(
            existing_docs.select("doc_type", "file_path"),
            ["doc_type", "file_path"],
            "left_anti",
        )
    if landed_files is not None:
        new_docs = new_docs.join(
            landed_files.select("file_path"), "file_path", "left_anti"
        )
    store_documents(new_docs, store)


def extract_ballot_arrays(voting_files: DataFrame, output_dir: str) -> DataFrame:
    """Write each voting's ballot array to ``output_dir/arrays`` and read them back.

    Files without a ballot array are listed in ``output_dir/skipped``. The input is not modified.
    """
    with staging(voting_files.sparkSession) as stage:
        with temporary_settings(voting_files.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            parsed = stage(parse_ballot_arrays(voting_files))
        has_votes = F.col("status") == PROCESSED
        publish_json(
            parsed.filter(~has_votes).select("file_path", "status"),
            f"{output_dir}/skipped",
        )
        return publish_json(
            parsed.filter(has_votes).drop("status"), f"{output_dir}/arrays"
        )
