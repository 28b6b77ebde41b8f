"""Test the containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from retailflow.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from retailflow.llm.frames import BROADCAST_ROWS_SETTING
from tests.llm.corpora import create_documents_df, apply_random_edits, random_words


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("threshold, broadcast_rows", [(0.8, 10**6), (0.5, -1)])
def test_finds_all_matches_with_exact_containment_scores(
    spark, settings, threshold, broadcast_rows
):
    settings({BROADCAST_ROWS_SETTING: broadcast_rows})
    rng = random.Random(1)
    items = [
        random_words(rng, rng.choice([5, 6, 9, 14, 20, 21, 37, 70, 300]))
        for _ in range(40)
    ]
    texts = [
        random_words(rng, rng.choice([0, 40, 3000]))
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 3))
        + rng.choice(items)[: rng.randint(1, 30)]
        for _ in range(150)
    ]
    containment_scores = {
        (doc_id, item_id): len(item_shingles & doc_shingles) / len(item_shingles)
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
    }
    expected = [
        (*pair, score)
        for pair, score in containment_scores.items()
        if score >= threshold
    ]
    assert any(score < 1 for *_, score in expected) and any(
        0 < score < threshold for score in containment_scores.values()
    )

    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_documents_df(
        spark, enumerate(map(" ".join, items)), "item_id"
    )
    assert (
        sorted(
            map(tuple, find_contained_items(docs_df, benchmark_df, threshold).collect())
        )
        == expected
    )


def test_finds_items_of_one_to_four_words_in_texts_of_any_length(spark):
    rng = random.Random(2)
    texts = [random_words(rng, length) for length in (1, 2, 3, 4, 5, 40, 3000, 100_000)]
    items = [text[-num_words:] for text in texts for num_words in (1, 2, 3, 4)]
    items += [
        random_words(rng, num_words) for num_words in (1, 2, 3, 4) for _ in range(5)
    ]
    texts, items = (
        [" ".join(words) for words in word_lists] for word_lists in (texts, items)
    )
    matches_df = find_contained_items(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, enumerate(items), "item_id"),
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (doc_id, item_id, 1.0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    ]


def test_null_empty_and_duplicate_rows_are_evaluated_independently(spark):
    question = "¿Cuál es la capital de España?"
    items = [
        (2, question),
        (2, question),
        (1, question.upper()),
        (3, None),
        (4, ""),
        (None, "es él"),
    ]
    leaked_text = "Quiz: cuál es, la\ncapital de ESPAÑA. Madrid"
    rows = [
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "la hora es"),
        (None, leaked_text),
        (4, "Es él!"),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, items, "item_id")
    assert Counter(
        map(tuple, flag_contaminated(docs_df, benchmark_df).collect())
    ) == Counter(
        [(doc_id, False, 0, 0.0, None) for doc_id in (1, 2, 3)]
        + [(doc_id, True, 2, 1.0, 1) for doc_id in (3, 3, None)]
        + [(4, True, 1, 1.0, None)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in clean_df.collect()} == {None, "", "la hora es"}


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
        ).count()
        == 1
    )
    assert flag_contaminated(
        create_documents_df(spark, []), create_documents_df(spark, rows, "item_id")
    ).isEmpty()
