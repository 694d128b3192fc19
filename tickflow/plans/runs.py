"""Output and checkpoint locations for a single run of a built-in job."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickflow.streaming.runner import Progress
from tickflow.tables.market import Market
from tickflow.workspace import job_folder

log = logging.getLogger(__name__)

# Default symbol for single-symbol queries and the market model.
LEADING_SYMBOL = "ZORVEX:ABRX-NUMR"


@dataclass(frozen=True)
class Run:
    """A per-run directory on shared storage with a standard layout."""

    spark: SparkSession
    folder: str

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> "Run":
        """Begin a run with no tables and no saved progress."""
        return cls(spark, job_folder(spark, job))

    @property
    def progress(self) -> Progress:
        """Checkpoint settings for a stream that processes all available input and then stops."""
        return Progress(self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return a path under the run directory."""
        return f"{self.folder}/{name}"

    def new_market(self, namespace: str | None = None) -> Market:
        """Define empty market tables, exposed in the SQL catalog only if ``namespace`` is given.

        If the namespace already exists, it is left unchanged and one with a random suffix is used instead.
        """
        if namespace and self.spark.catalog.databaseExists(namespace):
            existing_namespace = namespace
            namespace = f"{namespace}_{uuid.uuid4().hex}"
            log.warning(
                "the namespace %s exists already, so this run uses %s",
                existing_namespace,
                namespace,
            )
        return Market(self.path("market"), namespace)
