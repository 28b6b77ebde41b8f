"""Detect toxic passages as maximum-scoring segments of word log-odds.

Each word is scored by its log-odds of toxic versus clean usage, under an informative Dirichlet
prior (Monroe et al., "Fightin' Words", 2008). Stems are also scored, so rare forms of a word share
evidence. Words without significant evidence are pooled into one out-of-vocabulary (OOV) term with
slightly negative log-odds. A scan then finds all maximal segments. With log-odds as scores, a clean
text of `n` words contains about `K * n * exp(-s)` segments scoring at least `s` (Karlin and
Altschul, 1990). This extreme-value distribution determines which passages are significant and
normalizes for text length; logistic calibration converts the result to a probability. `K` and the
calibration curve are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from retailflow.llm.frames import broadcast_if_small, sample_training_rows
from retailflow.llm.segments import Segment, find_maximal_segments, compute_surprisal
from retailflow.llm.texts import (
    WORD_PATTERN,
    apply_text_udf,
    split_words_column,
    split_words,
)
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

_NUM_FOLDS = 8
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_WORD_END = "$"
# Pseudocount added to every term, split between the classes in proportion to their total counts.
_PRIOR_COUNT = 2.0
# A term is significant if its log-odds exceed this minimum by this many standard errors.
_MIN_LOG_ODDS, _STANDARD_ERRORS = 1.0, 2.5
_PRIOR_TOXIC_RATE = 0.05
_SCORE_SCHEMA = (
    "struct<score: double, surprise: double, "
    "passages: array<struct<start: long, end: long, log_odds: double, e_value: double>>>"
)


class Lexicon:
    """Log-odds of the significant stems and words, with a default for OOV words."""

    def __init__(self, log_odds: Mapping[str, float], other_log_odds: float):
        self.log_odds = dict(log_odds)
        self.other_log_odds = other_log_odds
        self._beginnings = {
            term.removesuffix(_WORD_END)[:_SHORTEST_STEM] for term in log_odds
        }

    def score(self, word: str) -> float:
        """Return the highest log-odds of the word and its stems, or 0 if none is significant."""
        stems = (word[:length] for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1))
        return max(self.log_odds.get(term, 0.0) for term in (word + _WORD_END, *stems))

    def segments(self, words: Sequence[str]) -> list[Segment]:
        """Return the maximal-scoring segments of the word sequence."""
        prefixes = self._beginnings
        candidate_indices = [
            i for i, word in enumerate(words) if word[:_SHORTEST_STEM] in prefixes
        ]
        hits = (
            (i, score) for i in candidate_indices if (score := self.score(words[i]))
        )
        return find_maximal_segments(hits, self.other_log_odds)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the log of the extreme-value constant `K`, and the calibration coefficients."""

    lexicon: Lexicon
    log_rate: float
    intercept: float
    slope: float

    def judge(self, text: str, max_e_value: float) -> tuple[float, float, list[tuple]]:
        """Score one text and return the fields of `_SCORE_SCHEMA`."""
        words = split_words(text)
        segments = self.lexicon.segments(words)
        normalized_scores = _normalize_scores(
            [segment.score for segment in segments], len(words), self.log_rate
        )
        e_values = (math.exp(-value) for value in normalized_scores)
        significant = [
            pair for pair in zip(segments, e_values) if pair[1] <= max_e_value
        ]
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text)] if significant else []
        )
        passages = [
            (spans[start][0], spans[end - 1][1], log_odds, e_value)
            for (start, end, log_odds), e_value in significant
        ]
        surprisal = compute_surprisal(normalized_scores)
        score = _sigmoid(self.intercept + self.slope * math.log1p(surprisal))
        return float(score), surprisal, passages


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    max_terms: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on up to `max_labelled` documents labelled by `labels.toxic`.

    Null labels and ids are ignored, a document with conflicting labels is treated as toxic, and
    duplicate texts count once. The lexicon contains every significant term and is shipped to every
    task, so exceeding `max_terms` raises ValueError. Without examples of both classes, all texts
    get the same score.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    doc_labels = broadcast_if_small(
        materialize(sample_training_rows(doc_labels, "doc_id", max_labelled))
    )
    examples = (
        docs.select("doc_id", "text").join(doc_labels, "doc_id").select("text", "toxic")
    )
    examples = materialize(examples.withColumn("text_hash", xxhash64("text")))
    duplicate_counts = materialize(
        examples.groupBy("text_hash").count().filter("count > 1")
    )
    examples = examples.join(
        broadcast_if_small(duplicate_counts), "text_hash", "left"
    ).select(
        "text",
        "toxic",
        pmod("text_hash", lit(_NUM_FOLDS)).alias("fold"),
        (1 / coalesce("count", lit(1))).alias("weight"),
    )
    *out_of_fold_lexicons, lexicon = _build_lexicons(
        materialize(_count_document_frequencies(examples)), max_terms
    )

    def score_out_of_fold(rows):
        for text, toxic, fold, weight in rows:
            words = split_words(text or "")
            scores = [
                segment.score for segment in out_of_fold_lexicons[fold].segments(words)
            ]
            yield toxic, weight, len(words), scores

    schema = "toxic boolean, weight double, words long, scores array<double>"
    return _calibrate(
        lexicon, materialize(map_rows(examples, score_out_of_fold, schema))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Return each row's `doc_id`, probability `score`, surprisal (`surprise`) and toxic `passages`.

    Each passage has `start` and `end` offsets in code points, its `log_odds`, and its `e_value`:
    the expected number of passages scoring at least as high in a clean text of the same length.
    Only passages with an E-value of at most `max_e_value` are returned. Null and empty texts get
    the lowest score and no passages. Scoring depends only on the text, so duplicate rows and null
    ids pass through. Texts are never truncated, empty input returns an empty DataFrame, and other
    columns are ignored.
    """
    prediction = apply_text_udf(
        lambda text: model.judge(text, max_e_value), "text", _SCORE_SCHEMA
    )
    return docs.select("doc_id", prediction.alias("judged")).select(
        "doc_id", "judged.*"
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Compute the weighted document frequency of each word per fold and class."""
    word = explode(array_distinct(split_words_column("text"))).alias("word")
    doc_words = examples.select(word, "fold", "toxic", "weight")
    return doc_words.groupBy("word", "fold", "toxic").agg(F.sum("weight").alias("uses"))


def _out_of_fold_count(fold: int, toxic: bool) -> Column:
    condition = (col("fold") != fold) & (col("toxic") == toxic)
    return coalesce(F.sum(when(condition, col("uses"))), lit(0.0))


def _build_lexicons(doc_frequencies: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    folds = range(_NUM_FOLDS + 1)
    class_counts = [
        array(_out_of_fold_count(fold, True), _out_of_fold_count(fold, False))
        for fold in folds
    ]
    totals = doc_frequencies.agg(*class_counts).first()

    def estimate_log_odds(fold: int) -> Column:
        total_toxic, total_clean = (total + 1 for total in totals[fold])
        prior = _PRIOR_COUNT / (total_toxic + total_clean)
        toxic = class_counts[fold][0] + prior * total_toxic
        clean = class_counts[fold][1] + prior * total_clean
        log_odds = log(toxic / clean) - math.log(total_toxic / total_clean)
        margin = (
            log_odds - _STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean) - _MIN_LOG_ODDS
        )
        return struct(log_odds.alias("log_odds"), margin.alias("margin"))

    stems = (
        when(F.length("word") >= length, substring("word", 1, length))
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    terms = array_compact(array(concat("word", lit(_WORD_END)), *stems))
    max_margin = array_max("estimates.margin")
    significant_terms = (
        doc_frequencies.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(array(*map(estimate_log_odds, folds)).alias("estimates"))
        .filter(max_margin > 0)
        .take(max_terms + 1)
    )
    if len(significant_terms) > max_terms:
        raise ValueError(
            f"More than {max_terms} terms are significant; raise max_terms"
        )
    log_odds_by_fold = [
        {
            term: estimates[fold].log_odds
            for term, estimates in significant_terms
            if estimates[fold].margin > 0
        }
        for fold in folds
    ]
    oov_log_odds = _compute_oov_log_odds(
        doc_frequencies, Lexicon(log_odds_by_fold[-1], 0.0), totals[-1]
    )
    return [Lexicon(fold_log_odds, oov_log_odds) for fold_log_odds in log_odds_by_fold]


def _compute_oov_log_odds(
    doc_frequencies: DataFrame, lexicon: Lexicon, totals: Sequence[float]
) -> float:
    oov_words = doc_frequencies.filter(
        apply_text_udf(lexicon.score, "word", "double") == 0
    )
    toxic, clean = oov_words.agg(
        _out_of_fold_count(_NUM_FOLDS, True), _out_of_fold_count(_NUM_FOLDS, False)
    ).first()
    return min(
        math.log((toxic + 1) / (totals[0] + 1) * (totals[1] + 1) / (clean + 1)), 0.0
    )


def _calibrate(lexicon: Lexicon, scored_examples: DataFrame) -> ToxicityModel:
    clean_examples = scored_examples.filter("NOT toxic")
    total_words = clean_examples.agg(F.sum("words")).first()[0] or 0
    background_scores = clean_examples.select(explode("scores").alias("score"))
    count, median = background_scores.agg(
        F.count("*"), F.median(F.round("score", 1))
    ).first()
    # Fit the distribution at the median, which is robust to a few toxic texts mislabelled as clean.
    reference_score = median or min(lexicon.log_odds.values(), default=0.0)
    log_rate = reference_score + math.log((count + 1) / 2 / (total_words + 1))

    def compute_calibration_points(rows):
        for toxic, weight, n_words, scores in rows:
            yield float(toxic), weight, math.log1p(
                compute_surprisal(_normalize_scores(scores, n_words, log_rate))
            )

    # Safe to collect: three numbers per labelled document, and the training sample size is capped.
    points = map_rows(
        scored_examples,
        compute_calibration_points,
        "toxic double, weight double, evidence double",
    ).collect()
    return ToxicityModel(lexicon, log_rate, *_fit_logistic_curve(points))


def _normalize_scores(
    scores: Sequence[float], n_words: int, log_rate: float
) -> list[float]:
    return [score - log_rate - math.log(n_words) for score in scores]


def _sigmoid(value):
    return (1 + np.tanh(value / 2)) / 2


def _fit_logistic_curve(points: Sequence[tuple]) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method.

    A prior pseudo-observation and an L2 penalty on the slope keep the coefficients finite.
    """
    labels, weights, feature = np.array(
        [(_PRIOR_TOXIC_RATE, 1.0, 0.0), *sorted(points)]
    ).T
    design_matrix = np.column_stack([np.ones_like(feature), feature])
    penalty = np.diag([0.0, 0.05])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (labels - predicted)) - penalty @ coefficients
        )
        hessian = (
            design_matrix.T * weights * predicted * (1 - predicted)
        ) @ design_matrix + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1.0)
    return float(coefficients[0]), float(coefficients[1])
