"""Test Order MinHash clustering against brute-force all-pairs edit distance."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import near_duplicates
from retailflow.llm.alignment import is_within_edit_distance
from retailflow.llm.buckets import map_tiles, tile_seats
from retailflow.llm.frames import BROADCAST_ROWS_SETTING
from retailflow.llm.near_duplicates import (
    OrderMinHash,
    Tables,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    components,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    random_words,
)
from tests.shops import collect_as_dict

SEQUENCES = st.lists(st.integers(0, 3), max_size=45)


@given(SEQUENCES, SEQUENCES)
@settings(max_examples=300, deadline=None, database=None)
def test_alignment_threshold_matches_exact_edit_distance(left, right):
    distance = edit_distance(left, right)
    arrays = (np.uint32(left), np.uint32(right))
    assert is_within_edit_distance(*arrays, distance) and not is_within_edit_distance(
        *arrays, distance - 1
    )


def test_alignment_handles_shift_beyond_narrow_band():
    tokens = np.arange(3000, dtype=np.uint32)
    assert is_within_edit_distance(
        tokens, tokens + 200, 400
    ) and not is_within_edit_distance(tokens, tokens + 200, 399)


def compute_sketch(doc_id: int, words: list[str]) -> tuple:
    return next(
        near_duplicates._compute_sketches(
            [(doc_id, 0, " ".join(words))], OrderMinHash()
        )
    )


def count_collisions(left: list[str], right: list[str]) -> int:
    return len(
        np.intersect1d(compute_sketch(1, left)[-1], compute_sketch(2, right)[-1])
    )


def substitute_words(words: list[str], positions: Iterable[int]) -> list[str]:
    positions = set(positions)
    return [f"{word}{i}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize("length", [5, 10, 20, 30, 50, 55, 200])
def test_recall_at_threshold_across_lengths_and_edit_patterns(length):
    rng = random.Random(length)
    edit_patterns = [
        lambda text: substitute_words(text, rng.sample(range(length), length // 5)),
        lambda text: substitute_words(text, range(2, length, 5)),
        lambda text: [word for i, word in enumerate(text) if i % 5 != 2],
    ]
    texts = [random_words(rng, length) for _ in range(300)]
    for edit in edit_patterns:
        assert sum(count_collisions(text, edit(text)) > 0 for text in texts) >= 270


def test_sketches_collide_at_threshold_and_are_sensitive_to_order_and_repetition():
    rng = random.Random(1)
    texts = [random_words(rng, 200) for _ in range(200)]
    assert (
        sum(
            count_collisions(text, apply_random_edits(rng, text, 40)) > 0
            for text in texts
        )
        >= 180
    )
    assert all(
        count_collisions(text, apply_random_edits(rng, text, 20)) for text in texts
    )
    swapped_collisions = np.mean(
        [count_collisions(text, text[100:] + text[:100]) for text in texts]
    )
    assert swapped_collisions < 0.55 * count_collisions(texts[0], texts[0])
    assert count_collisions(["ha"] * 20, ["ha"] * 400) <= 1


def test_parity_bound_never_prunes_similar_pairs():
    rng = random.Random(2)
    base_texts = [random_words(rng, length) for length in (9, 20, 22, 41, 43)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, len(base) // 4))
        for base in base_texts
        for _ in range(12)
    ]
    rows = [
        (False, doc_id, doc_id, *compute_sketch(doc_id, text)[3:6:2])
        for doc_id, text in enumerate(texts)
    ]
    tile = near_duplicates._Tile((0, 0, 0), rows, OrderMinHash())
    candidate_pairs = {
        tuple(sorted((tile.ids[index], tile.ids[candidate])))
        for index, candidates in tile.candidates()
        for candidate in candidates
    }
    assert set(find_similar_pairs(texts)) <= candidate_pairs
    assert all(low // 12 == high // 12 for low, high in candidate_pairs)


def find_similar_pairs(texts: list[list[str]]) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(texts), 2)
        if 2 * len({*left} & {*right}) > len({*left})
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]


def test_tiles_cover_each_cross_cluster_pair_exactly_once(spark):
    items_df = spark.range(60).selectExpr("id", "IF(id < 40, 0, id) AS class")
    members_df = items_df.selectExpr("id", "7L AS bucket")

    def generate_pairs(tile, rows):
        pairs = (
            pair
            for pair in combinations(rows, 2)
            if tile[1] == tile[2] or pair[0][0] != pair[1][0]
        )
        return [(*sorted((left[1], right[1])), len(rows)) for left, right in pairs]

    assignments_df = tile_seats(members_df, items_df, block_size=5)
    actual = map_tiles(
        assignments_df,
        items_df.select("id"),
        generate_pairs,
        "low long, high long, held long",
    ).collect()
    expected = [pair for pair in combinations(range(60), 2) if pair[1] >= 40]
    assert sorted((low, high) for low, high, _ in actual) == expected
    assert max(tile_size for _, _, tile_size in actual) <= 20


def test_clusters_match_brute_force_with_hot_buckets_and_shared_passages(
    spark, settings
):
    settings({BROADCAST_ROWS_SETTING: -1})
    rng = random.Random(3)
    base_text, passage, chain_text = (random_words(rng, 50) for _ in range(3))
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 2)) for _ in range(60)]
    texts += [passage + random_words(rng, 25) for _ in range(30)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 4) for _ in range(12)]
    texts += [
        base_text[25:] + base_text[:25],
        base_text * 2,
        *(random_words(rng, 30) for _ in range(20)),
    ]
    rng.shuffle(texts)
    expected = components(range(len(texts)), find_similar_pairs(texts))
    assert sorted(Counter(expected.values()).values())[-3:] == [1, 12, 60]

    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(docs_df, OrderMinHash(block_size=8))
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == expected


def test_shared_passage_keeps_row_count_linear_and_duplicates_detectable(
    spark, monkeypatch
):
    rng = random.Random(5)
    config = OrderMinHash(crowd=16, block_size=32)
    assignment_dfs = []
    passage = random_words(rng, 60)
    texts = [passage + random_words(rng, 40) for _ in range(1000)]
    texts += [substitute_words(text, range(60, 100, 2)) for text in texts[:100]]

    def capture_tile_assignments(*args):
        assignment_dfs.append(tile_seats(*args))
        return assignment_dfs[-1]

    monkeypatch.setattr(near_duplicates, "tile_seats", capture_tile_assignments)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(map(" ".join, texts))), config
    )
    duplicates = collect_as_dict(clusters_df.filter("NOT kept"), "doc_id", "class_id")
    assert len(duplicates) >= 90 and all(
        doc_id == original_id + 1000 for doc_id, original_id in duplicates.items()
    )
    assert assignment_dfs[0].count() <= len(texts) * count_collisions(
        texts[0], texts[0]
    )


def test_hot_bucket_retains_pairs_whose_overlap_is_mostly_the_shared_passage(spark):
    passage = [f"common{i}" for i in range(79)]
    texts = [passage + [f"own{doc_id}x{i}" for i in range(21)] for doc_id in range(300)]
    # One more shared word puts both equal-length and minimum-length texts at the threshold.
    texts += [substitute_words(text, range(80, 100)) for text in texts[:60]] + [
        texts[60][:80]
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(docs_df, OrderMinHash(crowd=4, block_size=32))
    duplicates = collect_as_dict(clusters_df.filter("NOT kept"), "doc_id", "class_id")
    assert duplicates == {300 + original_id: original_id for original_id in range(61)}


def test_hot_bucket_without_rare_words_compares_all_pairs(spark):
    rng = random.Random(6)
    passage = [f"common{i}" for i in range(60)]
    texts = [rng.sample(passage, 60) for _ in range(60)]
    texts += [text[1:] + text[:1] for text in texts[:10]]
    config = OrderMinHash(
        tables=(Tables(1, minima=1, kmer_words=1),), crowd=4, block_size=32
    )
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(map(" ".join, texts))), config
    )
    duplicates = collect_as_dict(clusters_df.filter("NOT kept"), "doc_id", "class_id")
    assert duplicates == {60 + original_id: original_id for original_id in range(10)}


def test_drops_all_near_duplicates_in_hot_bucket(spark):
    passage = [f"common{i}" for i in range(79)]
    texts = [passage + [f"own{doc_id}x{i}" for i in range(21)] for doc_id in range(100)]
    texts += [substitute_words(text, range(80, 100)) for text in texts]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    deduplicated_df = drop_near_duplicates(
        docs_df, OrderMinHash(crowd=4, block_size=32)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(100))


def test_edge_case_rows_are_clustered_and_one_row_per_cluster_is_kept(spark):
    rng = random.Random(4)
    long_text = random_words(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Hi, there"),
        (5, "hi THERE."),
        (6, "twice"),
        (6, "twice"),
    ]
    rows += [
        (None, "twice"),
        (7, " ".join(long_text)),
        (8, " ".join(apply_random_edits(rng, long_text, 500))),
    ]
    docs_df = create_documents_df(spark, rows)
    assert Counter(map(tuple, cluster_near_duplicates(docs_df).collect())) == Counter(
        [
            (1, 1, True),
            (2, 1, False),
            (3, 3, True),
            (4, 4, True),
            (5, 4, False),
            (6, 6, True),
        ]
        + [(6, 6, True), (None, None, True), (7, 7, True), (8, 7, False)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 6, None, 7]
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
