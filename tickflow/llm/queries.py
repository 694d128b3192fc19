"""Predefined queries over a corpus directory. Each query takes ``(spark, data_dir)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from tickflow.functions.columns import null_as_false
from tickflow.llm.context_mixing import train_context_mixing
from tickflow.llm.corpus import read_table, text_or_empty
from tickflow.llm.decontamination import find_leaks, mark_leaks
from tickflow.llm.line_dedup import remove_repeated_lines
from tickflow.llm.packing import pack_documents
from tickflow.llm.quality import assess_quality, train_line_model
from tickflow.llm.simhash import group_near_duplicates
from tickflow.llm.surrogates import replace_entities
from tickflow.llm.tokenizing import Vocabulary
from tickflow.llm.toxicity import train_abuse_chain
from tickflow.llm.unigram import train_unigram_model

log = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SURROGATE_KEY_SETTING = "spark.tickflow.surrogates.secret"

DEDUPLICATED_LINES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT [doc_id]) OVER same_key >= 5
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same_key AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and the unigram baseline.

    One fifth of the documents are ``held_out`` based on the CRC-32 of their id. Both models train on the rest,
    including documents with a null id. ``lang`` is used only for training; scores depend only on the text.
    """
    is_held_out = null_as_false(crc32(col("doc_id").cast("string")) % 5 == 1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    train_docs = docs.filter(~col("held_out"))
    baseline = train_unigram_model(train_docs)
    model = train_context_mixing(train_docs, language=col("lang"))
    return baseline.score(
        docs, "doc_id", "held_out", model.scores().alias("mixed")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(baseline.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "mixed.score",
        "mixed.n_bytes",
        "mixed.bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, mixing sources and separating duplicates."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(VOCABULARY_FILE),
        SEQUENCE_TOKENS,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its deduplicated text."""
    deduplicated = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's lines with a model trained on ``labels``, and flag the documents to keep."""
    docs = _read_texts(spark, data_dir)
    return assess_quality(
        docs, train_line_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, and report the location of the closest match."""
    docs = _read_texts(spark, data_dir)
    return mark_leaks(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict abuse probabilities with a classifier chain trained on ``labels``, and flag toxic documents."""
    docs = _read_texts(spark, data_dir)
    return (
        train_abuse_chain(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogate values.

    The secret key is read from the session config :data:`SURROGATE_KEY_SETTING`.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        log.warning(
            "%s is not set; surrogates use a public key that is fit for trials only",
            SURROGATE_KEY_SETTING,
        )
    return replace_entities(_read_texts(spark, data_dir), secret_key or "trial")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges at Hamming distance <= 2)."""
    components = group_near_duplicates(_read_texts(spark, data_dir))
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
