"""Test token counts against reference tokenizers, and ledger totals against a full recount."""

import base64
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows
from tickflow import filesystem
from tickflow.llm.token_ledger import GROUP_KEYS, TokenLedger, roll_up
from tickflow.llm.tokenizing import SPLIT_PATTERN, Vocabulary, count_tokens
from tickflow.settings import SettingError

CHANGES_SCHEMA = (
    "doc_id bigint, source string, lang string, text string, deleted boolean"
)
SOURCES = ["web", "books", None]


@pytest.fixture(scope="module")
def vocabularies():
    return [
        Vocabulary.load(name)
        for name in (
            "byte_bpe_50k.tiktoken",
            "piece_bpe_32k.model",
            "byte_bpe_50k.json",
        )
    ]


@pytest.fixture(scope="module")
def counters(vocabularies):
    return {vocabulary.version: vocabulary.counter() for vocabulary in vocabularies}


@pytest.fixture(scope="module")
def encoding(vocabularies):
    lines = vocabularies[0].content.splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "the",
        "'s",
        "é",
        "12",
        "!",
        "語",
        "“",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY, max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_counts_match_full_text_encoding(
    vocabularies, counters, encoding, texts
):
    counts = counters[vocabularies[0].version](pa.array(texts))
    assert counts.tolist() == [len(encoding.encode_ordinary(text)) for text in texts]


def test_all_vocabulary_formats_handle_edge_case_and_long_texts(
    spark, vocabularies, encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(random.Random(17), 30_000),
    ]
    docs_df = make_df(spark, "documents", enumerate(texts))
    counts = [row[0] for row in docs_df.select(count_tokens(vocabularies)).collect()]
    for text, (tiktoken_count, sentencepiece_count, json_count) in zip(texts, counts):
        assert tiktoken_count == json_count == len(
            encoding.encode_ordinary(text or "")
        ) and bool(sentencepiece_count) == bool(text)


def test_counts_very_long_whitespace_run(vocabularies, counters):
    assert (
        counters[vocabularies[0].version](pa.array([" " * 1_500_000 + "x"]))[0]
        == 1_500_000
    )


def test_totals_track_random_changes_and_ignore_replayed_batches(
    spark, tmp_path, vocabularies, counters
):
    rng, ledger, state, history = random.Random(18), TokenLedger(str(tmp_path)), {}, []
    for batch_id, batch_vocabs in enumerate(
        [vocabularies[:1], vocabularies[:2], vocabularies[1:2], vocabularies[:2]]
    ):
        rows = [
            (
                doc_id,
                *map(
                    rng.choice,
                    (
                        SOURCES,
                        ["en", None],
                        [generate_text(rng, 20), None],
                        [True, False, None],
                    ),
                ),
            )
            for doc_id in [*rng.choices(range(40), k=30), None, None]
        ]
        rows += rows[:3]
        changes_df = with_conflicting_columns(
            spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(2),
            "tokenizer",
            "n_tokens",
        )
        assert ledger.commit(batch_id, changes_df, batch_vocabs) and not ledger.commit(
            rng.randint(0, batch_id), changes_df, batch_vocabs
        )

        for version in (vocabulary.version for vocabulary in batch_vocabs):
            counts = counters[version](
                pa.array([row[3] or "" for row in rows])
            ).tolist()
            for count, row in sorted(
                zip(counts, rows),
                key=lambda pair: (pair[0], pair[1][1] or "", pair[1][2] or ""),
            ):
                if not row[4]:
                    state[object() if row[0] is None else row[0], version] = (
                        row[1],
                        row[2],
                        version,
                    ), count
        deleted_ids = {row[0] for row in rows if row[4]}
        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        }
        doc_counts, token_counts = (
            Counter(group for group, _ in state.values()),
            Counter(),
        )
        for group, count in state.values():
            token_counts[group] += count
        history.append(
            {(*group, doc_counts[group], token_counts[group]) for group in doc_counts}
        )
        assert set(ledger.totals(spark).collect()) == history[-1]
    assert set(ledger.totals(spark, as_of=1).collect()) == history[1]
    assert ledger.entries(spark).filter("n_documents < 0").count() > 0


def test_failed_batch_is_counted_exactly_once_after_retry(
    spark, tmp_path, vocabularies, monkeypatch
):
    ledger = TokenLedger(str(tmp_path))
    changes_df = spark.createDataFrame(
        [(1, "web", "en", "two words", False)], CHANGES_SCHEMA
    )
    assert ledger.commit(0, changes_df.limit(0), vocabularies[:1])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "make_folder", lambda *_: 1 / 0)
        ledger.commit(5, changes_df, vocabularies[:1])
    assert ledger.totals(spark).count() == 0
    assert ledger.commit(5, changes_df, vocabularies[:1])
    assert ledger.totals(spark).select("n_documents", "n_tokens").collect() == [(1, 2)]
    with pytest.raises(SettingError, match="too late"):
        ledger.commit(4, changes_df, vocabularies[:1])


def test_later_batches_read_compacted_balances_instead_of_old_entries(
    spark, tmp_path, vocabularies, monkeypatch
):
    ledger = TokenLedger(str(tmp_path), compact_every=2)

    def commit(batch_id, *changes):
        rows = [(doc_id, "web", None, text, text is None) for doc_id, text in changes]
        return ledger.commit(
            batch_id,
            spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1),
            vocabularies[:1],
        )

    ledger.compact(spark)
    commit(0, (1, "one"), (2, "one two"), (3, "one two three"), (None, "one"))
    commit(3, (1, "one two three four"), (2, None), (None, "one"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "make_folder", lambda *_: 1 / 0)
        ledger.compact(spark)
    assert commit(4, (1, "one two"), (2, "one"), (3, None)) and not commit(
        0, (1, "one")
    )

    input_dirs = {file.split("/")[-4] for file in ledger.balances(spark).inputFiles()}
    assert input_dirs == {"balances-3", "batch-4"}
    balances_df = (
        ledger.balances(spark)
        .select("doc_id", "n_documents", "n_tokens")
        .orderBy("doc_id")
    )
    assert balances_df.collect() == [(None, 2, 2), (1, 1, 2), (2, 1, 1)]
    assert [ledger.totals(spark, as_of).first()[-2:] for as_of in (0, 3, None)] == [
        (4, 7),
        (4, 9),
        (4, 5),
    ]
    assert ledger.entries(spark).groupBy().sum("n_documents", "n_tokens").first() == (
        4,
        5,
    )


def test_roll_up_distinguishes_null_keys_from_subtotals(spark):
    totals_df = spark.createDataFrame(
        [("web", "en", "v", 1, 10), ("web", None, "v", 2, 5)],
        [*GROUP_KEYS, "n_documents", "n_tokens"],
    )
    expected = [("source and language", 10), ("source and language", 5), ("source", 15)]
    expected += [("language", 10), ("language", 5), ("corpus", 15)]
    assert_same_rows(
        roll_up(totals_df).select("level", "n_tokens"),
        (dict(level=level, n_tokens=count) for level, count in expected),
    )
