"""Publish results for downstream consumers. Each function reads back and returns the written data."""

import logging

from pyspark.sql import DataFrame

from rollcall.models.evaluation import Evaluation
from rollcall.record import VotingRecord
from rollcall.schemas import VOTES_ENRICHED_SCHEMA
from rollcall.sources.raw import STRICT_JSON_OPTIONS
from rollcall.sources.tables import Table

logger = logging.getLogger(__name__)


def publish_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Snappy-compressed Parquet."""
    df.write.parquet(folder, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as UTF-8 JSON Lines, including null fields."""
    df.write.json(folder, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**STRICT_JSON_OPTIONS)
        .json(folder)
    )


def publish_votes_enriched(record: VotingRecord, folder: str) -> DataFrame:
    """Write all ballots enriched with member names, partitioned by term."""
    table = Table(record.votes_enriched.sparkSession, folder, VOTES_ENRICHED_SCHEMA)
    table.overwrite(record.votes_enriched, clustered=True)
    return table.read()


def publish_evaluation(evaluation: Evaluation, folder: str) -> DataFrame:
    """Write a model's ``predictions`` and held-out ``metrics`` under ``folder``, and log the metrics."""
    metrics = publish_json(evaluation.metrics, f"{folder}/metrics").first()
    logger.info("held-out quality, stored in %s: %s", folder, metrics.asDict())
    return publish_parquet(evaluation.predictions, f"{folder}/predictions")
