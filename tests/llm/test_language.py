"""Test each language identification signal in isolation, and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from retailflow.llm import language
from retailflow.llm.jobs import read_corpus_table
from tests.llm.corpora import create_documents_df, random_words

# Two synthetic languages that share the syllable "la".
SYLLABLES = {"de": "la sch ung keit", "fr": "la eau oi ment"}
UNSEEN_LANGUAGE_TEXTS = (
    "De rivier steeg de hele nacht en het dorp werd wakker met water in de straten. Niemand had"
    " verwacht dat de dijk het zou begeven, en de bewoners moesten hun huizen verlaten.",
    "Il fiume è salito per tutta la notte e il paese si è svegliato con l'acqua nelle strade."
    " Nessuno si aspettava che l'argine cedesse, e gli abitanti hanno lasciato le loro case.",
)


def generate_text(lang: str, num_words: int = 30) -> str:
    return " ".join(random_words(random.Random(num_words), num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, num_words))
        for lang in SYLLABLES
        for num_words in range(100, 140)
    ]
    rows += [(None, "x"), ("de", None)]
    return language.train_trigram_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_markup_tld_host_and_domain_each_resolve_ambiguous_text(spark, model):
    crawl_rows = [
        ("", generate_text(lang), f"http://www.{lang}-site.com/", lang)
        for lang in SYLLABLES
    ] * 30
    cases = {
        ("host", "lala", "https://user@WWW.de-site.com:8080/page", None): ("de", True),
        ("domain", "lala", "http://new.fr-site.com", None): ("fr", True),
        ("suffix", "lala", "http://elsewhere.at/", None): ("de", True),
        ("markup", "lala", None, "fr"): ("fr", True),
        ("text beats all", generate_text("fr"), "http://www.de-site.com", "de"): (
            "fr",
            True,
        ),
        ("very long", generate_text("de", 100_000), None, "xx"): ("de", True),
        ("unknown script", "совсем другой язык " * 5, "http://www.de-site.com", "de"): (
            "und",
            False,
        ),
        ("no letters", "123 !!", "http://www.de-site.com", "de"): ("und", False),
        ("empty", "", None, None): ("und", False),
        ("null", None, None, None): ("und", False),
    }
    rows = [*crawl_rows, *cases, ("no evidence", "lala", "http://elsewhere.org", None)]
    pages_df = spark.createDataFrame(
        rows, "key string, text string, host string, declared string"
    )
    predictions_df = language.identify_languages(
        pages_df, model, col("key"), col("host"), col("declared")
    )
    actual = {row.key: (row.language, row.accepted) for row in predictions_df.collect()}
    assert {case: actual[case[0]] for case in cases} == cases
    assert not actual["no evidence"][1]


def test_posteriors_match_reference_evidence_fusion(spark, model):
    rng = random.Random(1)
    hosts = ["a.x.org", "b.x.org", "y.org", "z.fr", "w.z.fr"]
    texts = [
        "lala",
        "la",
        "sch",
        "laoi",
        generate_text("de", 3),
        generate_text("fr", 2),
    ]
    rows = [
        (key, *map(rng.choice, (texts, hosts, ["de", "fr", None]))) for key in range(60)
    ]

    def normalize(weights):
        return weights / weights.sum(axis=0)

    def get_hierarchy_keys(key: int) -> list:
        host_labels = rows[key][2].split(".")
        return [host_labels[-1:], host_labels[-2:], host_labels, key]

    text_probs = np.array(
        [normalize(np.exp(model.log_likelihoods(row[1]))) for row in rows]
    )
    declared_counts = 10 * (0.9 * np.eye(3) + 0.1 / 3)
    for index, lang in enumerate(("de", "fr")):
        declared_counts[index] += text_probs[[row[3] == lang for row in rows]].sum(
            axis=0
        )
    declared_likelihoods = dict(zip(("de", "fr"), normalize(declared_counts)))

    pages_df = spark.createDataFrame(
        rows, "key long, text string, host string, declared string"
    )
    predictions_df = language.identify_languages(
        pages_df, model, *map(col, ("key", "host", "declared"))
    )
    for key, predicted_lang, confidence, _ in predictions_df.collect():
        prior = normalize(text_probs.sum(axis=0) + 1)
        if get_hierarchy_keys(key)[0] == ["fr"]:
            prior = (prior + [0, 1, 0]) / 2
        level_counts = [
            sum(
                probs
                for other_key, probs in enumerate(text_probs)
                if get_hierarchy_keys(other_key)[level] == group_key
            )
            for level, group_key in enumerate(get_hierarchy_keys(key))
        ]
        for parent_counts, child_counts in zip(level_counts, level_counts[1:]):
            prior = normalize(parent_counts - child_counts + 10 * prior)
        posterior = normalize(
            text_probs[key] * prior * declared_likelihoods.get(rows[key][3], 1)
        )
        assert predicted_lang == model.languages[posterior.argmax()]
        assert confidence == pytest.approx(posterior.max())


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    rows = [
        (lang, generate_text("de", num_words))
        for lang in ("zz", "aa")
        for num_words in range(40, 60)
    ]
    texts_df = spark.createDataFrame(rows, "lang string, text string")
    predictions_df = language.identify_languages(
        texts_df, language.train_trigram_model(texts_df), col("lang")
    )
    assert {(row.language, row.accepted) for row in predictions_df.collect()} == {
        ("aa", False)
    }


def test_labels_do_not_leak_into_predictions_and_unseen_languages_are_rejected(
    spark, data_dir
):
    docs = read_corpus_table(spark, str(data_dir / "sf0.001"), "documents").collect()
    wrong_labels = dict(
        zip((doc.doc_id for doc in docs if doc.lang == "en"), ("xx", "yy", "de"))
    )
    rows = [
        (doc.doc_id, doc.text, wrong_labels.get(doc.doc_id, doc.lang)) for doc in docs
    ]
    rows += [
        (-doc_id, text, "en") for doc_id, text in enumerate(UNSEEN_LANGUAGE_TEXTS, 1)
    ]
    texts_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predictions_df = language.identify_languages(
        texts_df, language.train_trigram_model(texts_df), col("doc_id")
    )
    actual = {row.key: row.language for row in predictions_df.collect()}
    assert {actual[doc_id] for doc_id in wrong_labels} == {"en"}
    assert [actual[-1], actual[-2]] == ["und", "und"]


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark):
    docs_df = create_documents_df(spark, [(1, generate_text("de"))]).withColumn(
        "lang", lit(None).cast("string")
    )
    with pytest.raises(ValueError, match="No language"):
        language.drop_unidentified(docs_df, language.train_trigram_model(docs_df))


def test_extracts_declared_language_from_html(spark):
    expected = {
        '<!DOCTYPE html><HTML class="a" LANG="pt-BR">': "pt",
        "<html xml:lang=fr><p lang='de'>": "fr",
        '<html><meta http-equiv="Content-Language" content="ES">': "es",
        '<html lang=""><p lang="de">': None,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert (
        dict(
            pages_df.select(
                "html", language.extract_declared_language("html")
            ).collect()
        )
        == expected
    )


def test_filter_evaluates_rows_independently_and_preserves_columns(spark, model):
    rows = [
        (1, generate_text("de")),
        (1, generate_text("de")),
        (1, "?"),
        (None, generate_text("de")),
        (2, generate_text("fr")),
        (3, None),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = language.drop_unidentified(docs_df, model, wanted=["de"])
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in filtered_df.collect()] == [generate_text("de")] * 3


def test_empty_input_trains_and_returns_empty_result(spark):
    docs_df = create_documents_df(spark, []).withColumn("lang", lit("de"))
    assert language.drop_unidentified(
        docs_df, language.train_trigram_model(docs_df)
    ).isEmpty()


def test_identifies_held_out_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
    trained_model = language.train_trigram_model(docs_df.filter("doc_id % 2 = 0"))
    predictions_df = language.identify_languages(
        docs_df.filter("doc_id % 2 = 1"), trained_model, col("lang"), col("source")
    )
    assert (
        predictions_df.agg(avg(expr("int(accepted AND language = key)"))).first()[0]
        >= 0.99
    )
