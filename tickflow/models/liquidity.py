"""Cluster symbols into liquidity classes by trade frequency and trade value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tickflow.operators.trades import has_turnover
from tickflow.workspace import materialize

_FEATURES = ("log_trades", "mean_log_value")
_SYMBOLS_PER_TASK = 100_000
# Floating-point summation order is nondeterministic; round the features to make reruns reproducible.
_DECIMALS = 8


def cluster_by_liquidity(
    stored: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each symbol a ``cluster_id`` by k-means on its two standardised features.

    Cluster 0 has the lowest trade frequency. Results are deterministic for a given ``seed``.
    """
    symbol_features = materialize(
        stored.filter(has_turnover())
        .groupBy("symbol")
        .agg(
            log(count("*")).alias("log_trades"),
            avg(log("price") + log("volume")).alias("mean_log_value"),
        )
    )
    n_symbols, means, stddevs = symbol_features.agg(
        count("*"), array(*map(avg, _FEATURES)), array(*map(stddev_pop, _FEATURES))
    ).first()
    if n_symbols < 2:
        return symbol_features.withColumn("cluster_id", lit(0))
    scaled = (
        (
            F.round((col(name) - mean) / stddev, _DECIMALS)
            if round(stddev, _DECIMALS)
            else lit(0.0)
        )
        for name, mean, stddev in zip(_FEATURES, means, stddevs)
    )
    # Even with a fixed seed, k-means initialization depends on partitioning and row order.
    points = (
        symbol_features.repartition(n_symbols // _SYMBOLS_PER_TASK + 1, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector(array(*scaled)))
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *symbol_features.columns, ranks[col("prediction")].alias("cluster_id")
    )
