"""Test segment search against brute force, and toxicity scores against held-out labels.

The toxic words in the small corpus are nonsense words made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from retailflow.llm.jobs import read_corpus_table, toxicity_scores
from retailflow.llm.segments import find_maximal_segments, compute_surprisal
from retailflow.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import create_documents_df, random_words


def best_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (low, high) for low in range(start, end) for high in range(low + 1, end + 1)
    ]
    low, high = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[low:high])) <= 0:
        return []
    return [
        *best_segments(scores, start, low),
        (low, high, score),
        *best_segments(scores, high, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=30))
@settings(max_examples=300, deadline=None, database=None)
def test_finds_all_maximal_segments(scores):
    hits = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == best_segments(scores, 0, len(scores))


def test_surprisal_grows_with_high_scoring_segments_and_ignores_low_scoring_ones():
    assert (
        compute_surprisal([])
        == 0
        < compute_surprisal([-1.0])
        < compute_surprisal([5.0])
        < compute_surprisal([5.0, 5.0])
    )
    assert (
        compute_surprisal([5.0, -3.0]) == compute_surprisal([5.0])
        and compute_surprisal([5000.0]) == 5000
    )


def test_locates_toxic_passages_at_any_position_and_scores_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    texts = [
        generate_text(40) + (" grobnak zarflin" if doc_id % 5 == 0 else "")
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, [*enumerate(texts), (2, None)]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_labelled=250,
    )
    toxic_passage = "Grobnak, zarflins! GROBNAK zarflin grobnaky"
    long_text = f"İ𝒜 {toxic_passage}. {generate_text(50_000)} {toxic_passage}"
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(50_000)),
        (None, long_text),
        (None, long_text),
    ]
    *clean_rows, toxic_row, duplicate_row = score_toxicity(
        create_documents_df(spark, rows), model
    ).collect()
    assert all(0 <= row.score < 0.1 and not row.passages for row in clean_rows)
    assert toxic_row == duplicate_row and toxic_row.score > 0.9
    assert [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == [toxic_passage, toxic_passage]


def test_lexicon_and_scores_match_reference_and_exceeding_max_terms_raises(spark):
    rng = random.Random(2)
    toxic_words = ["grobnak", "grobnaky", "zarf", "fex"]
    texts = [
        random_words(rng, 20)
        + rng.sample(toxic_words, 2 if doc_id % 4 == 0 else doc_id % 50 == 1)
        for doc_id in range(400)
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    model = train_toxicity_model(docs_df, labels_df)

    def extract_terms(word: str) -> list[str]:
        return [
            f"{word}$",
            *(word[:length] for length in range(4, min(len(word), 8) + 1)),
        ]

    term_counts = Counter()
    totals = Counter({True: 1, False: 1})
    for doc_id, words in enumerate(texts):
        totals[doc_id % 4 == 0] += len(set(words))
        term_counts.update(
            (term, doc_id % 4 == 0)
            for word in set(words)
            for term in extract_terms(word)
        )
    lexicon = {}
    for term, _ in term_counts:
        toxic_count, clean_count = (
            term_counts[term, label] + 2 * totals[label] / totals.total()
            for label in (True, False)
        )
        log_odds = math.log(toxic_count / clean_count * totals[False] / totals[True])
        if log_odds - 2.5 * math.sqrt(1 / toxic_count + 1 / clean_count) > 1:
            lexicon[term] = log_odds
    assert model.lexicon.log_odds == pytest.approx(lexicon) and "fex$" in lexicon

    for row in score_toxicity(docs_df, model).collect():
        words, default_log_odds = texts[row.doc_id], model.lexicon.other_log_odds
        scores = [
            max(lexicon.get(term, 0) for term in extract_terms(word))
            or default_log_odds
            for word in words
        ]
        baseline_score = model.log_rate + math.log(len(words))
        surprisal = compute_surprisal(
            s - baseline_score for *_, s in best_segments(scores, 0, len(words))
        )
        logit = model.intercept + model.slope * math.log1p(surprisal)
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
    with pytest.raises(ValueError, match="max_terms"):
        train_toxicity_model(docs_df, labels_df, max_terms=len(lexicon) - 1)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "any words")]), model)
        .first()
        .score
        < 0.1
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_precision_and_recall_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir).filter("held_out")
    labeled_df = scored_df.join(read_corpus_table(spark, input_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labeled_df.agg(
        *map(F.sum, (expr("predicted * toxic"), "predicted", "toxic"))
    ).first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.9
    )
