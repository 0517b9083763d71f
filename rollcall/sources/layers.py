"""The silver and gold layers: groups of tables that must be consistent with each other."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.rules import Rules
from rollcall.sources import files
from rollcall.sources.layout import Terms
from rollcall.sources.tables import Table


class UnfinishedLayerError(RuntimeError):
    """Raised when a layer is missing or partially written. Rerun the interrupted job to recover."""


@dataclass(frozen=True)
class LayerStatus:
    """The job that last wrote to a layer, and its rules. A new ``version`` is assigned when the job completes."""

    job: str | None = None
    rules: str | None = None
    version: str | None = None


@dataclass(frozen=True)
class Layer:
    """A folder of tables with a status file that prevents downstream jobs from reading partial writes.

    Only one job may write to a layer at a time.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType]

    @classmethod
    def silver(cls, spark: SparkSession, folder: str) -> "Layer":
        """Return the silver layer in ``folder``: the four cleaned tables."""
        return cls(spark, folder, schemas.SILVER_SCHEMAS)

    @classmethod
    def gold(cls, spark: SparkSession, folder: str) -> "Layer":
        """Return the gold layer in ``folder``: the four analytics tables and the optional ``votes_enriched``."""
        return cls(
            spark,
            folder,
            schemas.GOLD_SCHEMAS | {"votes_enriched": schemas.VOTES_ENRICHED_SCHEMA},
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", self.schemas[name])

    def status(self) -> LayerStatus:
        """Read the status file. Return an empty status if it is missing or truncated."""
        try:
            return LayerStatus(
                **json.loads(files.read_text_file(self.spark, self._note) or "{}")
            )
        except json.JSONDecodeError:
            return LayerStatus()

    def read(self, name: str, terms: Terms | None = None) -> DataFrame:
        """Read a table. Raise if the layer is incomplete or the table is missing."""
        self.finished_version()
        if not self[name].exists():
            raise UnfinishedLayerError(f"{self[name].path} is missing")
        return self[name].read(terms)

    def rules(self) -> Rules:
        """Return the rules that the completed layer was built with."""
        self.finished_version()
        return Rules.from_text(self.status().rules)

    def has_finished(self, job: str, rules: Rules) -> bool:
        """Return whether the layer holds the complete output of ``job`` run with ``rules``."""
        status = self.status()
        return (status.job, status.rules) == (
            job,
            str(rules),
        ) and status.version is not None

    def finished_version(self) -> str:
        """Return the layer's version. Raise if it was never built or the last job did not complete."""
        status = self.status()
        if status.version is None:
            reason = (
                f"the job '{status.job}' did not finish"
                if status.job
                else "it has not been built"
            )
            raise UnfinishedLayerError(f"{self.folder} cannot be used: {reason}")
        return status.version

    @contextmanager
    def writing(self, job: str, rules: Rules) -> Iterator[None]:
        """Mark the layer as incomplete until the block exits successfully."""
        self._record(LayerStatus(job, str(rules)))
        yield
        self._record(LayerStatus(job, str(rules), uuid.uuid4().hex))

    def check_updatable(self, job: str, rules: Rules) -> None:
        """Reject an incremental update if the layer is unbuilt, left incomplete by another job or built with other rules."""
        status = self.status()
        if status.job != job:
            self.finished_version()
        if status.rules != str(rules):
            raise ValueError(
                f"{self.folder} was built with other rules ({status.rules}); rebuild it to change them"
            )

    def register_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        self.finished_version()
        for name in self.schemas:
            if self[name].exists():
                self[name].read().createOrReplaceTempView(name)

    @property
    def _note(self) -> str:
        return f"{self.folder}/_STATUS"

    def _record(self, status: LayerStatus) -> None:
        files.write_text_file(self.spark, self._note, json.dumps(asdict(status)))
