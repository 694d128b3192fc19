"""Ridge regression with a time-based train/test split.

The solver uses the normal equations, so training takes a single pass over any number of examples.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, least, lit

from tickflow.models.evaluation import evaluate
from tickflow.workspace import materialize

# The L2 penalty acts like this many zero-effect pseudo-examples, so it weakens as the training set grows.
_PRIOR_EXAMPLES = 50
# Floating-point summation order is nondeterministic; round the weights to make reruns reproducible.
_WEIGHT_DECIMALS = 8


@dataclass(frozen=True)
class Forecaster:
    """A prediction task on the stored trades.

    Attributes:
        examples: Builds rows with the features and ``label``, ``made_at`` (the example's reference
            timestamp) and ``settled_at`` (the latest timestamp that its label depends on).
        features: The feature columns.
        bounds: The lower and upper bounds that predictions are clipped to.
        untrained: The fallback prediction when there is no training data.
    """

    examples: Callable[[DataFrame], DataFrame]
    features: tuple[str, ...]
    bounds: tuple[float, float]
    untrained: float

    def backtest(self, stored: DataFrame, split_time: datetime, path: str) -> DataFrame:
        """Train on examples settled before ``split_time`` and add an ``estimate`` to those made at or after it.

        The model and its evaluation against the baseline are saved under ``path``.
        """
        examples = materialize(self.examples(stored))
        training = examples.filter(col("settled_at") < split_time)
        held_out = examples.filter((col("made_at") >= split_time) & isnotnull("label"))
        model = self.fit(training)
        if model is None:
            scored = held_out.withColumn("estimate", lit(self.untrained))
        else:
            model.save(f"{path}/model")
            scored = held_out.withColumn("estimate", self.estimate(model))
        evaluate(training, scored, col("estimate")).report(
            stored.sparkSession, f"{path}/evaluation"
        )
        return scored

    def score(self, stored: DataFrame, path: str) -> DataFrame:
        """Add an ``estimate`` to every example, using the model saved under ``path``."""
        model = LinearRegressionModel.load(f"{path}/model")
        return self.examples(stored).withColumn("estimate", self.estimate(model))

    def fit(self, training: DataFrame) -> LinearRegressionModel | None:
        """Fit a regression of ``label`` on the features, or return None if there are no examples."""
        n_examples = training.count()
        if n_examples == 0:
            return None
        assembled = VectorAssembler(
            inputCols=list(self.features), outputCol="features"
        ).transform(training)
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_EXAMPLES / n_examples
        )
        return regression.fit(assembled.select("features", "label"))

    def estimate(self, model: LinearRegressionModel) -> Column:
        """Return the model's prediction as a column expression, clipped to the bounds."""
        intercept, *weights = (
            round(float(w), _WEIGHT_DECIMALS)
            for w in (model.intercept, *model.coefficients)
        )
        prediction = sum(
            (weight * col(name) for weight, name in zip(weights, self.features)),
            lit(intercept),
        )
        lower, upper = self.bounds
        return least(greatest(prediction, lit(lower)), lit(upper))
