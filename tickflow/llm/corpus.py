"""Read corpus tables and join results back to their source rows."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from tickflow import filesystem
from tickflow.settings import require_positive
from tickflow.workspace import materialize

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_MEGABYTE = 1024**2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the schema declared in :data:`TABLE_SCHEMAS`.

    Text costs far more to process than to read, so a table that is too small to get enough input
    splits is repartitioned across the cores.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path).select(
        *(col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS[table].items())
    )
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    size_mb = filesystem.total_bytes(spark, path) // _MEGABYTE
    return (
        df.repartition(min(parallelism, size_mb))
        if 1 < size_mb < 16 * parallelism
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a composite key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid a collision with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_on_row_key(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by left-joining ``results_df``, which has a unique :func:`row_key` and one value per row.

    Unmatched documents get null. Results grow with the corpus and can be far larger than their size
    on disk, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    key_col = unique_column_name(docs_df, "attached_key")
    value_col = unique_column_name(docs_df, "attached_value")
    joined_df = docs_df.withColumn(key_col, row_key()).join(
        results_df.toDF(key_col, value_col).hint("shuffle_hash"), key_col, "left"
    )
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_chars: int
) -> DataFrame:
    """Return a bounded, deterministic sample of labelled texts for training a classifier.

    ``labels_df`` has ``doc_id`` and 0/1 columns. Rows with a null are ignored, and conflicting labels
    resolve to the maximum. The result has ``text``, the labels and ``draw``, a pseudorandom sort key.
    It is deduplicated by text and limited to ``max_documents`` texts and ``max_chars`` characters in
    total. Texts longer than a tenth of ``max_chars`` are excluded.
    """
    require_positive(max_documents=max_documents, max_chars=max_chars)
    max_labels = [
        F.max(name).alias(name) for name in labels_df.columns if name != "doc_id"
    ]
    doc_labels_df = (
        labels_df.dropna()
        .groupBy("doc_id")
        .agg(*max_labels)
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_labels_df = doc_labels_df.orderBy("draw").limit(max_documents)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    per_document_df = texts_df.groupBy("draw").agg(
        F.max("text").alias("text"), *max_labels
    )
    eligible_df = per_document_df.filter(length("text") <= max_chars // 10)
    sample_df = materialize(
        eligible_df.groupBy("text").agg(F.min("draw").alias("draw"), *max_labels)
    )

    lengths = (
        sample_df.select("draw", length("text").alias("chars"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = np.cumsum(lengths["chars"].to_numpy(), dtype=np.int64) > max_chars
    return (
        sample_df.filter(col("draw") < lengths["draw"][over_limit.argmax()].as_py())
        if over_limit.any()
        else sample_df
    )
