"""Evaluate a model against a constant baseline on held-out examples."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean squared errors on held-out examples; None if there is no data to compute them from."""

    examples: int
    model_error: float | None
    baseline_error: float | None

    def report(self, spark: SparkSession, path: str) -> None:
        """Log the metrics and write them as JSON to a new directory."""
        metrics_json = json.dumps(asdict(self))
        log.info("%s: %s", path, metrics_json)
        spark.range(1, numPartitions=1).select(lit(metrics_json)).write.text(path)


def evaluate(training: DataFrame, scored: DataFrame, prediction: Column) -> Evaluation:
    """Compute the MSE of ``prediction`` and of a baseline that always predicts the mean training ``label``."""
    baseline = training.agg(avg("label")).scalar()
    squared_errors = scored.select(
        F.pow(prediction - col("label"), 2).alias("model"),
        F.pow(baseline - col("label"), 2).alias("baseline"),
    )
    return Evaluation(
        *squared_errors.agg(count("*"), avg("model"), avg("baseline")).first()
    )
