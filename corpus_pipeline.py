"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Each stage processes the full output of the previous one.
All stages except the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickflow.llm.corpus import read_table
from tickflow.llm.decontamination import drop_leaks, find_leaks
from tickflow.llm.line_dedup import remove_repeated_lines
from tickflow.llm.packing import pack_documents
from tickflow.llm.quality import drop_low_quality, train_line_model
from tickflow.llm.queries import SEQUENCE_TOKENS, VOCABULARY_FILE
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.tokenizing import Vocabulary
from tickflow.workspace import job_folder, write_and_reload

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or mostly boilerplate."""
    model = train_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs.select(*_COLUMNS), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently repeated lines and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    cleaned = remove_repeated_lines(docs.select(*_COLUMNS))
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        *_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*_COLUMNS), shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_leaks(
        docs.select(*_COLUMNS), find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. A null or empty text contributes only its separator token."""
    return pack_documents(docs, Vocabulary.load(VOCABULARY_FILE), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory and reading it back."""
    job_dir = job_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs
