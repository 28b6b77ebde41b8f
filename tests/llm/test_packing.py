"""Test packing against sequential best-fit decreasing, and the text-to-sequence round trip."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailflow.llm import packing
from retailflow.llm.encoding import Encoder
from tests.llm.corpora import create_documents_df, random_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's ΟΔΟΣ e ́ x\x1cy z 2^10 ^ <|endoftext|>!",
    "tie",
    "tie",
    " ".join(random_words(random.Random(1), 5000)),
]


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(max_examples=300, deadline=None, database=None)
def test_packing_plan_matches_sequential_best_fit(lengths):
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in expected_loads if load + length <= 20), default=0
        )
        if best_fit_load:
            expected_loads.remove(best_fit_load)
        expected_loads.append(best_fit_load + length)

    planned_loads = Counter()
    for length, start, end, sequence_id, per_sequence, offset in packing.plan_best_fit(
        Counter(lengths), 20
    ):
        for i in range(end - start):
            assert (
                planned_loads[sequence_id + i // per_sequence]
                == offset + i % per_sequence * length
            )
            planned_loads[sequence_id + i // per_sequence] += length
    assert sorted(planned_loads.values()) == sorted(expected_loads) and sorted(
        planned_loads
    ) == list(range(len(expected_loads)))


@pytest.mark.parametrize(
    "vocabulary, word_by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_sequences_contain_exactly_the_tokens_of_every_row(
    spark, vocabulary, word_by_word
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "tie"), (None, "a " * 31), (9, "a " * 32)]
    chunks_df = packing.tokenize_into_chunks(
        create_documents_df(spark, rows), tokenizer_path, 32, word_by_word=word_by_word
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "'extra' AS offset", "'extra' AS rank"), 32
    )
    sequences = {
        row.sequence_id: row.input_ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]

    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 32, start, *token_ids[start : start + 32])
            for start in range(0, len(token_ids), 32)
        ]
    assert Counter(actual) == Counter(expected)
    assert max(map(len, sequences.values())) == 32
    assert sum(map(len, sequences.values())) == sum(
        len(chunk) - 3 for chunk in expected
    )


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    )


@given(texts=st.lists(st.text() | st.text("ab's.^ \nΣ\u0301"), max_size=8))
@settings(max_examples=300, deadline=None, database=None)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    batch = pa.array(texts, pa.string())
    assert list(encoder.by_words(batch)) == list(encoder.whole(batch))


@pytest.mark.parametrize(
    ("texts", "by_size"),
    [
        (["It's", "Größe,", "12^3", "ΟΔΟΣ!", "漢字", "<|endoftext|>", "a</w>"], True),
        # Lowercasing makes the first word one byte longer and the second one byte shorter.
        (["İ.", "ẞ"], False),
        (["e\u0301.", "ab"], False),
        (["a\u00a0b", "c"], False),
    ],
)
def test_splits_by_byte_length_only_when_word_lengths_are_preserved(
    encoder, texts, by_size
):
    batch = pa.array(texts)
    assert (encoder._parted_by_size(texts) is not None) == by_size
    assert list(encoder.by_words(batch)) == list(encoder.whole(batch))


def test_packing_accepts_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = spark.sql("SELECT 1 AS doc_id, 0 AS piece, 33 AS length")
    assert packing.pack_chunks(chunks_df.limit(0), 32).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 32"):
        packing.pack_chunks(chunks_df, 32)
