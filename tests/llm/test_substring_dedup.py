"""Test substring deduplication against brute force, from the wavelet tree to the full job."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import jobs, substring_dedup
from retailflow.llm.definitions import REMOVED_REPEATS_SQL
from retailflow.llm.fm_index import FMIndex
from retailflow.llm.frames import BROADCAST_ROWS_SETTING
from retailflow.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from retailflow.llm.wavelet import WaveletTree
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    apply_random_edits,
    random_words,
)
from tests.shops import assert_same_rows, rows_of


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[list[bytes]]:
    """Return each row's words after removing windows that also occur under a lower document ID."""
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)

    def remove_duplicate_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        return [word for i, word in enumerate(words) if i not in removed_positions]

    return [remove_duplicate_windows(*row) for row in tokenized_rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], config: SubstringDedupConfig
) -> None:
    expected = Counter(
        (doc_id, len((text or "").encode().split()), tuple(remaining_words))
        for (doc_id, text), remaining_words in zip(
            rows, deduplicate_brute_force(rows, config.window)
        )
    )
    actual = Counter()
    for row in rows_of(
        remove_duplicate_substrings(create_documents_df(spark, rows), config)
    ):
        remaining_words = tuple((row["text"] or "").encode().split())
        assert row["n_removed"] == row["n_words"] - len(remaining_words)
        actual[row["doc_id"], row["n_words"], remaining_words] += 1
    assert actual == expected


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.3, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 500)
    positions = rng.integers(0, len(symbols) + 1, (2, 500))
    expected = [
        [(symbols[:pos] == symbol).sum() for symbol, pos in zip(query_symbols, row)]
        for row in positions
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected
    probabilities = np.bincount(symbols) / len(symbols)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert tree.bit_count / len(symbols) < entropy + 1 < np.log2(symbols.max())


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=14)),
        min_size=1,
    )
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(passages):
    doc_ids, texts = map(list, zip(*passages))
    symbols = np.unique(list(f" {' '.join(texts)} "), return_inverse=True)[1]
    index = FMIndex(
        symbols, np.repeat([0, *doc_ids], [1, *(len(text) + 1 for text in texts)])
    )
    expected = [0]
    for doc_id, text in passages:
        earlier_text = " ".join(
            other_text for other_id, other_text in passages if other_id < doc_id
        )
        for start in range(len(text) + 1):
            match_ends = (
                end
                for end in range(start, len(text) + 1)
                if text[start:end] in earlier_text
            )
            expected.append(max(match_ends) - start)
    assert index.matching_statistics(symbols, np.array(doc_ids)).tolist() == expected


def test_matches_brute_force_on_duplicates_edits_and_shared_passages(spark):
    rng = random.Random(1)
    texts = [random_words(rng, rng.randint(30, 400)) for _ in range(40)]
    texts += [apply_random_edits(rng, text, rng.randint(0, 5)) for text in texts[:20]]
    for length in (49, 50, 51, 120):
        passage = random_words(rng, length)
        for text in rng.sample(texts, 4):
            pos = rng.randint(0, len(text))
            text[pos:pos] = passage
    texts += [["la"] * 300, ["la"] * 55, ["la", "di"] * 90, ["di", "la"] * 25]
    rng.shuffle(texts)
    separators = (" ", " ", "\n", " \t\x0b\x0c\r")
    rows = [
        (i - 30, "".join(word + rng.choice(separators) for word in words))
        for i, words in enumerate(texts)
    ]
    assert_matches_brute_force(spark, rows, SubstringDedupConfig())


def test_matches_brute_force_with_small_shards_hot_anchors_and_shuffle_joins(
    spark, settings
):
    settings(
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, SubstringDedupConfig(8, 3, shard_words=200, crowd=60)
    )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    rng = random.Random(3)
    config = SubstringDedupConfig(shard_words=1000, crowd=10)
    passage = random_words(rng, 60)
    original_intervals = substring_dedup._intervals
    rows = [
        (doc_id, " ".join(random_words(rng, 40) + passage + random_words(rng, 40)))
        for doc_id in range(400)
    ]

    def find_intervals_with_size_check(shard, window):
        if len(shard) > 1000 // 50 + 10:
            raise MemoryError(f"{len(shard)} stretches in one shard")
        return original_intervals(shard, window)

    monkeypatch.setattr(substring_dedup, "_intervals", find_intervals_with_size_check)
    assert_matches_brute_force(spark, rows, config)


def test_edge_case_rows_match_documented_behavior(spark):
    rng = random.Random(4)
    passage = " ".join(random_words(rng, 50))
    long_text = " ".join(random_words(rng, 60_000))
    other_text = " ".join(random_words(rng, 70))
    rows = [
        (1, passage),
        (2, f"Título 😀:\n\n{passage}\tend  of\ntext "),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, passage.upper()),
        (None, passage),
        (None, other_text),
        (6, other_text),
        (6, other_text),
    ]
    rows += [(7, long_text), (8, f"x {long_text} y")]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows).withColumnRenamed("score", "removed")
    )
    assert {
        *CONFLICTING_COLUMNS,
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed",
    } - {"score"} == set(result_df.columns)
    changed_texts = {2: "Título 😀:\n\nend  of\ntext ", 8: "x y"}
    actual = rows_of(result_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        (doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows
    )
    assert {row["doc_id"]: row["removed"] for row in actual if row["n_removed"]} == {
        2: [{"start": 1, "end": 51}],
        8: [{"start": 1, "end": 60_001}],
    }


def test_accepts_empty_input_and_rejects_anchor_longer_than_window(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SubstringDedupConfig(window=5)


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    input_dir = tmp_path
    texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"]
    texts = [
        *texts.to_pylist(),
        None,
        "",
        " \n",
        "\tone\x0btwo \r\n three\u00a0four\x00 ",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, input_dir / "documents.parquet")
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
        expected = connection.sql(REMOVED_REPEATS_SQL).to_arrow_table().to_pylist()
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(rows_of(jobs.removed_repeats(spark, str(input_dir))), expected)
