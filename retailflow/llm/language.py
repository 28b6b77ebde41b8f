"""Language identification by Bayesian fusion of text and metadata.

    posterior ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood is naive Bayes over hashed character trigrams. The other two factors are
estimated from the corpus itself: each text contributes its text-only posterior as a soft vote, and
votes are summed by declared language and by host. Priors are smoothed hierarchically: host towards
domain, domain towards top-level domain (TLD), and TLD towards the whole corpus. Each level excludes
the votes of the level below, so a text never contributes to its own prior. Long texts are thus
classified mostly by content, while short ones rely more on their markup and related hosts.

Texts are assigned to folds by hash and scored with the counts from the other folds, which prevents
label leakage from the text itself or its duplicates. An extra "undetermined" class wins when a text
fits even the best-matching trained language poorly.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    exp,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from retailflow.llm.frames import row_key, exclude_keys
from retailflow.llm.texts import apply_text_udf
from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

# ISO 639 code for text that matches none of the trained languages.
UNDETERMINED = "und"

_FOLDS, _BUCKET_BITS = 4, 17
# Quantization step for storing log ratios as 16-bit integers.
_LOG_PROB_STEP = 1 / 1024
# A text must reach this fraction of its language's expected score, minus a tolerance for random
# variation, given in nats per square root of the text length.
_MIN_FIT, _FIT_SLACK = 0.6, 4.0
_TRIGRAM_MULTIPLIERS = np.uint32([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D])
# There are no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x32400
_UNIFORM_SMOOTHING_WEIGHT = 0.01
# Each letter appears in three trigrams, which naive Bayes would treat as independent evidence.
_TRIGRAM_OVERLAP = 3
# Prior strength as a pseudo-count of votes.
_PRIOR_VOTES = 10.0
_PRIOR_DECLARATION_ACCURACY = 0.9
_TLD_PRIOR_WEIGHT = 0.5
# Country-code TLDs grouped by their dominant language.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$|^[^.]*$"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^>]*?content-language[^>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probability ratios against uniform, by held-out fold, language and trigram bucket.

    `usual_fit` is each language's mean log ratio over the trigrams of held-out texts. The last of
    the `languages` is `UNDETERMINED`, which has no entry in `log_ratios` or `usual_fit`.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray
    usual_fit: np.ndarray
    is_letter: np.ndarray

    def log_likelihoods(self, text: str) -> list[float] | None:
        """Return per-language log-likelihoods relative to the best, or None for letterless text."""
        buckets = _hash_trigrams(text, self.is_letter)
        if not (count := len(buckets)):
            return None
        scores = [
            ratios.take(buckets).sum() * _LOG_PROB_STEP
            for ratios in self.log_ratios[_assign_fold(text)]
        ]
        expected_fit = self.usual_fit[np.argmax(scores)] if scores else 0
        all_scores = np.append(
            scores, max(_MIN_FIT * expected_fit * count - _FIT_SLACK * count**0.5, 0)
        )
        return ((all_scores - all_scores.max()) / _TRIGRAM_OVERLAP).tolist()


def train_trigram_model(
    labelled_docs: DataFrame, max_languages: int = 200
) -> TrigramModel:
    """Train a trigram model on the `text` and `lang` columns, ignoring rows where either is null.

    The model has a fixed size per language. Raises ValueError if `max_languages` is exceeded.
    """
    examples = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("lang") != UNDETERMINED)
    )
    labels = examples.select("lang").distinct().take(max_languages + 1)
    languages = sorted(row.lang for row in labels)
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    is_letter = np.array(
        [
            unicodedata.category(chr(i))[0] in "LM"
            for i in range(_LETTER_CODE_POINT_LIMIT)
        ]
    )
    is_letter[-1] = False

    def count_trigrams(rows):
        counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
        for language, text in rows:
            bucket_counts = counts[_assign_fold(text), languages.index(language)]
            np.add.at(bucket_counts, _hash_trigrams(text, is_letter), 1)
        return (
            (*key, np.flatnonzero(hist), hist[hist > 0]) for key, hist in counts.items()
        )

    group_keys = ["fold", "language", "bucket"]
    partial_counts = map_rows(
        examples,
        count_trigrams,
        "fold int, language int, bucket array<long>, n array<long>",
    )
    exploded = partial_counts.select(*group_keys[:2], inline(arrays_zip("bucket", "n")))
    *indices, sums = (
        column.to_numpy()
        for column in exploded.groupBy(group_keys).sum("n").toArrow().columns
    )
    counts = np.zeros((_FOLDS, len(languages), 1 << _BUCKET_BITS), np.float32)
    counts[*indices] = sums

    out_of_fold_counts = np.array(
        [np.delete(counts, fold, axis=0).sum(axis=0) for fold in range(_FOLDS)]
    )
    ratios = out_of_fold_counts / np.maximum(
        out_of_fold_counts.mean(axis=2, keepdims=True), 1e-30
    )
    log_ratios = np.log(
        (1 - _UNIFORM_SMOOTHING_WEIGHT) * ratios + _UNIFORM_SMOOTHING_WEIGHT
    )
    expected_fit = (counts * log_ratios).sum(axis=(0, 2)) / np.maximum(
        counts.sum(axis=(0, 2)), 1
    )
    quantized = np.round(log_ratios / _LOG_PROB_STEP).astype(np.int16)
    return TrigramModel(
        (*languages, UNDETERMINED), quantized, expected_fit.astype(float), is_letter
    )


def extract_declared_language(html: str | Column) -> Column:
    """Extract the primary language declared in a page's `html` or `meta` tag, or null if absent."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return lower(coalesce(*matches))


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    key: Column,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Classify each row's `text`, returning `key`, `language`, `confidence` and `accepted`.

    `address` is a URL, host or source name; all nulls are grouped as one host. `declared` is a
    language code, where null provides no evidence. A text is rejected if its posterior is below
    `min_confidence` or its language is undetermined: the text is null, has no letters (confidence
    0 in both cases), or matches no trained language. Ties are broken alphabetically. Every row
    contributes a vote, including duplicates. Texts are never truncated, empty input yields empty
    output, and other columns are ignored.
    """
    null_string = lit(None).cast("string")
    address = lower(coalesce(null_string if address is None else address, lit("")))
    declared = null_string if declared is None else declared
    languages = lit(list(model.languages))
    declared_position = nullif(array_position(languages, declared), lit(0))
    scored = df.select(
        key.alias("key"),
        regexp_extract(address, _HOST_PATTERN, 1).alias("host"),
        when(
            declared.isNotNull(), coalesce(declared_position, F.size(languages)) - 1
        ).alias("declared"),
        apply_text_udf(model.log_likelihoods, "text", "array<double>").alias("text"),
    )
    scored = materialize(scored)
    votes_df = scored.withColumn(
        "vote", _normalize(transform("text", lambda x: exp(x)))
    )

    evidence = lookup_join(
        votes_df, _compute_host_priors(votes_df, model.languages), "host"
    )
    prior = _smooth_leave_one_out("host_votes", "vote", col("domain_prior"))
    joint = _elementwise_product(
        _elementwise_product("vote", prior),
        _declaration_likelihoods(votes_df, len(model.languages)),
    )
    posteriors = evidence.select("key", _normalize(joint).alias("posterior"))
    confidence = array_max("posterior")
    best_language = get(
        languages, array_position("posterior", confidence).cast("int") - 1
    )
    return posteriors.select(
        "key",
        coalesce(best_language, lit(UNDETERMINED)).alias("language"),
        coalesce(confidence, lit(0.0)).alias("confidence"),
    ).withColumn(
        "accepted",
        (col("language") != UNDETERMINED) & (col("confidence") >= min_confidence),
    )


def drop_unidentified(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None = None,
    declared: Column | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Filter to the documents that `identify_languages` accepts, preserving all columns.

    If `wanted` is given, keep only those languages. Raises ValueError if the model was trained
    without labels and `docs` is not empty, since every document would be dropped.
    """
    if model.languages == (UNDETERMINED,) and not docs.isEmpty():
        raise ValueError("No language was trained: some documents need a `lang`")
    predictions = identify_languages(docs, model, row_key(docs), address, declared)
    is_allowed = col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    rejected_keys = (
        predictions.filter(~(col("accepted") & is_allowed)).select("key").distinct()
    )
    return exclude_keys(docs, materialize(rejected_keys))


def _assign_fold(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) % _FOLDS


def _hash_trigrams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Hash the trigram centred on each letter into a bucket, treating all non-letters as blanks."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter_mask = is_letter.take(code_points, mode="clip")
    code_points = code_points * letter_mask
    first, second, third = _TRIGRAM_MULTIPLIERS
    hashes = (
        code_points[:-2] * first + code_points[1:-1] * second + code_points[2:] * third
    )
    return (hashes[letter_mask[1:-1]] >> (32 - _BUCKET_BITS)).astype(np.intp)


def _elementwise_sum(column: str, size: int) -> Column:
    return array(*(coalesce(F.sum(get(column, i)), lit(0.0)) for i in range(size)))


def _elementwise_product(left: str | Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    # Bind the weights to a lambda argument so they are evaluated only once.
    return transform(array(weights), divide_by_sum)[0]


def _smooth_leave_one_out(total_votes: str, own_votes: str, prior: Column) -> Column:
    """Return the vote distribution excluding `own_votes`, smoothed towards the prior."""
    other_votes = zip_with(
        total_votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize(
        zip_with(other_votes, prior, lambda count, prob: count + _PRIOR_VOTES * prob)
    )


def _compute_host_priors(votes_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each `host` with its `host_votes` and a `domain_prior` estimated from other hosts."""
    size = len(languages)
    hosts = votes_df.groupBy("host").agg(
        _elementwise_sum("vote", size).alias("host_votes")
    )
    hosts = materialize(
        hosts.withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 0))
    )
    domains = hosts.groupBy("domain").agg(
        _elementwise_sum("host_votes", size).alias("domain_votes")
    )
    domains = domains.withColumn("suffix", regexp_extract("domain", r"\.([^.]+)$", 1))
    suffixes = domains.groupBy("suffix").agg(
        _elementwise_sum("domain_votes", size).alias("suffix_votes")
    )

    corpus_prior = (
        np.array(hosts.agg(_elementwise_sum("host_votes", size)).first()[0]) + 1
    )
    corpus_prior /= corpus_prior.sum()
    base_prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(size)):
        tld_prior = lit(
            (
                _TLD_PRIOR_WEIGHT * one_hot + (1 - _TLD_PRIOR_WEIGHT) * corpus_prior
            ).tolist()
        )
        if language in _TLDS_BY_LANGUAGE:
            matches_tld = col("suffix").isin(*_TLDS_BY_LANGUAGE[language])
            base_prior = when(matches_tld, tld_prior).otherwise(base_prior)

    domains = lookup_join(domains, suffixes, "suffix").select(
        "domain",
        "domain_votes",
        _smooth_leave_one_out("suffix_votes", "domain_votes", base_prior).alias(
            "above"
        ),
    )
    prior = _smooth_leave_one_out("domain_votes", "host_votes", col("above")).alias(
        "domain_prior"
    )
    return lookup_join(hosts, domains, "domain").select("host", "host_votes", prior)


def _declaration_likelihoods(votes_df: DataFrame, size: int) -> Column:
    """Return P(declared | language) for each language, or all ones if the row declares none."""
    counts = _PRIOR_VOTES * (
        _PRIOR_DECLARATION_ACCURACY * np.eye(size)
        + (1 - _PRIOR_DECLARATION_ACCURACY) / size
    )
    by_declared = votes_df.filter("declared IS NOT NULL").groupBy("declared")
    for declared, votes in by_declared.agg(_elementwise_sum("vote", size)).collect():
        counts[declared] += votes
    likelihoods = from_json(
        lit(str((counts / counts.sum(axis=0)).tolist())), "array<array<double>>"
    )
    return coalesce(
        get(likelihoods, col("declared").cast("int")), array_repeat(lit(1.0), size)
    )
