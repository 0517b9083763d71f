"""Live tables fed by a stream of raw voting files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators import documents, lines, silver
from rollcall.operators.packing import pack_bitmaps, unpack_bitmaps
from rollcall.plans.screening import write_quarantine
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import (
    BIGINT,
    SILVER_SCHEMAS,
    STRING,
    TIMESTAMP,
    VOTING_KEY,
    voting_keyed_struct,
    struct_of,
)
from rollcall.sources.scratch import Stage
from rollcall.sources.tables import Table
from rollcall.streaming.live_table import LiveTable, Sink


class LiveVotes(LiveTable):
    """The silver ``votes`` table. Each voting is upserted from its latest file, regardless of arrival order."""

    schema = SILVER_SCHEMAS["votes"]
    by_stretch = True

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, base_dir)
        self.rules = rules
        # Track file versions in a separate table because a voting's latest file may contain no ballots.
        versions_schema = voting_keyed_struct(landed_at=TIMESTAMP, file_path=STRING)
        self.versions = Table(
            spark, f"{base_dir}/versions", versions_schema, by_stretch=True
        )

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(VOTING_KEY).agg(
            F.max(documents.file_version()).alias("newest")
        )

    def stores(self, batch_id: int) -> list[Sink]:
        versions_sink = (
            self.versions,
            lambda df: self._newest(df).select(*VOTING_KEY, "newest.*"),
        )
        return [*super().stores(batch_id), versions_sink]

    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        parsed_df = stage(documents.parse_votings(batch_df))
        current_versions_df = self._newest(
            self.versions.lookup(
                documents.filter_valid_files(parsed_df).select(VOTING_KEY)
            )
        )
        # Accept equal versions too, so that a retried batch completes its writes.
        is_latest = F.isnull("newest") | (documents.file_version() >= F.col("newest"))
        latest_df = stage(
            documents.get_latest_valid_files(parsed_df)
            .join(current_versions_df, VOTING_KEY, "left")
            .filter(is_latest)
        )
        rejects_df = documents.build_rejects(
            parsed_df, documents.find_superseded_paths(parsed_df, latest_df)
        )
        write_quarantine(rejects_df, f"{self.folder}/quarantine/batch-{batch_id}")
        self.table.merge(
            silver.build_votes(silver.extract_ballots(latest_df), self.rules),
            latest_df.select(VOTING_KEY),
        )
        self.versions.append(latest_df)


class RebellionAlerts(LiveTable):
    """A log of votes against a club's strict party line. Each file is evaluated independently on arrival."""

    schema = StructType(
        [
            *struct_of(file_path=STRING),
            *voting_keyed_struct(
                mp_id=BIGINT, club=STRING, vote=STRING, party_line_strict=STRING
            ),
        ]
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, base_dir)
        self.rules = rules

    def stores(self, batch_id: int) -> list[Sink]:
        return []

    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        files_df = lines.filter_electronic_votings(
            documents.filter_valid_files(documents.parse_votings(batch_df)), self.rules
        )
        ballots_df = documents.explode_valid_entries(
            files_df, "file_path", *VOTING_KEY
        ).drop("options")
        with_lines_df = lines.with_party_lines_by_key(
            pack_bitmaps(ballots_df), ["file_path"], self.rules
        )
        alerts_df = unpack_bitmaps(lines.filter_rebellions(with_lines_df)).to(
            self.schema
        )
        # A retried batch overwrites its own partition, so every alert is logged exactly once.
        alerts_df.write.parquet(f"{self.table.path}/batch={batch_id}", mode="overwrite")
