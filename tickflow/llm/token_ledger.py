"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

Each batch tokenizes only its own documents. It writes a positive entry for each new count and a retraction
for each count it replaces, then applies these deltas to the previous totals. Storage is append-only:
a batch becomes visible once its folder has a commit marker, and attempts that fail earlier are ignored.

Entries are periodically compacted into balances, one per document and tokenizer. A batch reads previous
counts from the latest balances and subsequent entries, so its cost does not grow with the history.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    grouping,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tickflow import filesystem
from tickflow.functions.columns import null_as_false
from tickflow.llm.tokenizing import Vocabulary, count_tokens
from tickflow.settings import SettingError, require_positive
from tickflow.workspace import materialize, write_and_reload

GROUP_KEYS = ["source", "lang", "tokenizer"]

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_COMMIT_MARKER = "committed"


@dataclass(frozen=True)
class TokenLedger:
    """An append-only ledger of token counts on shared storage. Concurrent writers are not supported.

    Attributes:
        location: The ledger's root folder.
        compact_every: Number of uncompacted batches after which the next commit first runs :meth:`compact`.
    """

    location: str
    compact_every: int = 100

    def __post_init__(self) -> None:
        require_positive(compact_every=self.compact_every)

    def commit(
        self, batch_id: int, changes: DataFrame, vocabularies: Sequence[Vocabulary]
    ) -> bool:
        """Apply a batch idempotently and return whether it was new. Batch ids must be non-negative and increasing.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and ``deleted``. A delete removes the document
        from the totals of every tokenizer, and is a no-op for an unknown document. Any other row upserts the
        document's counts for the given ``vocabularies``; its counts for other vocabularies are unchanged.

        For duplicate ids within a batch, a delete takes precedence, then the row with the most tokens. Rows with
        a null id cannot be updated, so each is inserted. A null text has no tokens, a null ``deleted`` is false,
        and a null source or language forms its own group. An empty batch is committed like any other.
        """
        spark = changes.sparkSession
        batches = self._committed(spark, "batch")
        if batch_id in batches:
            return False
        if batch_id < max(batches, default=0):
            raise SettingError(
                f"batch {batch_id} comes too late: the ledger has reached {max(batches, default=0)}"
            )
        if not vocabularies:
            raise SettingError("a batch needs at least one vocabulary")

        if len(self._history(spark)[1]) >= self.compact_every:
            self.compact(spark)
        folder = self._new_attempt("batch", batch_id)
        token_counts = materialize(_count(changes, vocabularies))
        deltas = _build_delta_entries(token_counts, self._open_entries(spark))
        entries = write_and_reload(
            deltas.sortWithinPartitions("doc_id"), f"{folder}/entries"
        )
        write_and_reload(
            _net_entries(
                self.totals(spark).unionByName(entries.drop("doc_id")), GROUP_KEYS
            ),
            f"{folder}/totals",
        )
        filesystem.make_folder(spark, f"{folder}/{_COMMIT_MARKER}")
        return True

    def compact(self, spark: SparkSession) -> None:
        """Write a snapshot of the balances, range-partitioned by id. Existing files and totals are unchanged."""
        if uncompacted := self._history(spark)[1]:
            folder = self._new_attempt("balances", max(uncompacted))
            balances = self.balances(spark).repartitionByRange("doc_id")
            write_and_reload(
                balances.sortWithinPartitions("doc_id"), f"{folder}/entries"
            )
            filesystem.make_folder(spark, f"{folder}/{_COMMIT_MARKER}")

    def balances(self, spark: SparkSession) -> DataFrame:
        """Return each document's current count per tokenizer. Documents with a null id are summed per group."""
        return _net_entries(self._open_entries(spark), ["doc_id", *GROUP_KEYS])

    def totals(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group as of batch ``as_of`` (default: latest)."""
        batches = self._committed(spark, "batch")
        folders = [
            folder
            for batch_id, folder in batches.items()
            if as_of is None or batch_id <= as_of
        ]
        return _read_parquet(
            spark, _TOTALS_SCHEMA, [f"{folder}/totals" for folder in folders[-1:]]
        )

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the signed entries of all batches. A document's entries sum to its current counts."""
        return _read_parquet(
            spark,
            _ENTRIES_SCHEMA,
            [
                f"{folder}/entries"
                for folder in self._committed(spark, "batch").values()
            ],
        )

    def _open_entries(self, spark: SparkSession) -> DataFrame:
        """Read the latest balance snapshot and subsequent entries, which sum to the same counts as the full history."""
        snapshot_folders, uncompacted = self._history(spark)
        return _read_parquet(
            spark,
            _ENTRIES_SCHEMA,
            [
                f"{folder}/entries"
                for folder in (*snapshot_folders, *uncompacted.values())
            ],
        )

    def _history(self, spark: SparkSession) -> tuple[list[str], dict[int, str]]:
        """Return the folder of the latest balance snapshot, if any, and the folders of subsequent batches by id."""
        snapshots = self._committed(spark, "balances")
        last_compacted_id = max(snapshots, default=-1)
        uncompacted = {
            batch_id: folder
            for batch_id, folder in self._committed(spark, "batch").items()
            if batch_id > last_compacted_id
        }
        return list(snapshots.values())[-1:], uncompacted

    def _new_attempt(self, kind: str, batch_id: int) -> str:
        return f"{self.location}/{kind}-{batch_id}/{uuid.uuid4().hex}"

    def _committed(self, spark: SparkSession, kind: str) -> dict[int, str]:
        folders = {}
        for marker_path in filesystem.find(
            spark, self.location, f"{kind}-*/*/{_COMMIT_MARKER}"
        ):
            folder_name, attempt_id, _ = marker_path.split("/")
            folders[int(folder_name.removeprefix(f"{kind}-"))] = (
                f"{self.location}/{folder_name}/{attempt_id}"
            )
        return dict(sorted(folders.items()))


def roll_up(totals: DataFrame) -> DataFrame:
    """Add subtotals to a ledger's totals. ``level`` identifies each row's grouping level within its tokenizer."""
    levels = lit(["source and language", "source", "language", "corpus"])
    grouped = totals.groupingSets(
        [GROUP_KEYS, ["source", "tokenizer"], ["lang", "tokenizer"], ["tokenizer"]],
        *GROUP_KEYS,
    )
    return grouped.agg(
        levels[2 * grouping("source") + grouping("lang")].alias("level"),
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def _read_parquet(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders)


def _count(changes: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count tokens, returning one row per change and tokenizer."""
    is_deleted = null_as_false(col("deleted"))
    normalized = changes.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        col("lang").cast("string"),
        is_deleted.alias("deleted"),
        when(~is_deleted, col("text")).alias("text"),
    )
    token_counts = normalized.withColumn("counts", count_tokens(vocabularies)).drop(
        "text"
    )
    counts_by_version = map_from_arrays(
        lit([vocabulary.version for vocabulary in vocabularies]), "counts"
    )
    return token_counts.select(
        "*", explode(counts_by_version).alias("tokenizer", "n_tokens")
    ).drop("counts")


def _build_delta_entries(token_counts: DataFrame, history: DataFrame) -> DataFrame:
    preferred_change = F.max(struct("deleted", "n_tokens", "source", "lang")).alias(
        "winner"
    )
    rows_with_id = token_counts.filter(col("doc_id").isNotNull())
    deduplicated = (
        rows_with_id.groupBy("doc_id", "tokenizer")
        .agg(preferred_change)
        .select("doc_id", "tokenizer", "winner.*")
    )
    additions = deduplicated.unionByName(
        token_counts.filter(col("doc_id").isNull())
    ).filter(~col("deleted"))

    # Entries are sorted by id, so the range filter lets a batch of new documents skip scanning the history.
    min_id, max_id, versions = rows_with_id.agg(
        F.min("doc_id"), F.max("doc_id"), collect_set("tokenizer")
    ).first()
    changed_docs = rows_with_id.groupBy("doc_id").agg(
        bool_or("deleted").alias("deleted")
    )
    previous_entries = history.filter(col("doc_id").between(min_id, max_id)).join(
        changed_docs, "doc_id"
    )
    retractions = previous_entries.filter(
        col("deleted") | col("tokenizer").isin(versions)
    ).withColumns({"n_documents": -col("n_documents"), "n_tokens": -col("n_tokens")})
    return _net_entries(
        additions.withColumn("n_documents", lit(1)).unionByName(retractions),
        ["doc_id", *GROUP_KEYS],
    )


def _net_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed entries by ``keys`` and drop groups that net to zero."""
    sums = entries.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((col("n_documents") != 0) | (col("n_tokens") != 0))
