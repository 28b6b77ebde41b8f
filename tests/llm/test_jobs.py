"""End-to-end tests for the corpus jobs and pipeline. The injected credential is fake test data."""

from __future__ import annotations

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from retailflow.llm import jobs
from tests.llm.corpora import create_documents_df
from tests.shops import collect_as_dict, rows_of


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_main_texts_match_article_content(spark, folder):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in table(folder, "pages")
    }
    assert (
        collect_as_dict(jobs.main_texts(spark, folder), "page_id", "text") == expected
    )


def write_input_table(folder, name: str, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def test_warc_round_trip_preserves_digests_and_writes_duplicates_as_revisits(
    spark, folder, tmp_path
):
    pages = table(folder, "pages")
    edge_cases = [None, "", "ñ" * 49, "ñ" * 50, "long " * 500_000, pages[0]["html"]] * 2
    pages += [
        pages[0] | {"page_id": -page_id, "html": html}
        for page_id, html in enumerate(edge_cases, 1)
    ]
    expected, first_id_by_payload = [], {}
    for page in sorted(pages, key=lambda page: page["page_id"]):
        page_id, payload = page["page_id"], (page["html"] or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    result_df = jobs.warc_round_trip(spark, write_input_table(tmp_path, "pages", pages))
    assert sorted(map(tuple, result_df.collect())) == expected


def test_identifies_document_and_page_languages(spark, folder):
    labels = {(doc["doc_id"], None): doc["lang"] for doc in table(folder, "documents")}
    labels |= {
        (None, page["page_id"]): page["url"].split("/")[3]
        for page in table(folder, "pages")
    }
    predictions = jobs.identified_languages(spark, folder).collect()
    assert len(predictions) == len(labels)
    assert sum(
        labels[row.doc_id, row.page_id] == row.language for row in predictions
    ) >= 0.99 * len(predictions)


def test_shard_assignment_uses_all_shards_and_colocates_identical_texts(
    spark, folder, tmp_path
):
    docs = [
        *table(folder, "documents"),
        {"doc_id": -1, "text": None},
        {"doc_id": -2, "text": ""},
    ]
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    assignments = jobs.shard_assignment(
        spark, write_input_table(tmp_path, "documents", docs)
    ).collect()
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert {row.shard for row in assignments} == set(range(40))


def test_secret_report_lists_and_hashes_spans(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    texts = {doc["doc_id"]: doc["text"] for doc in table(folder, "documents")}
    report = rows_of(jobs.secret_report(spark, folder))
    assert len(report) == len(texts) and any(row["n_assign"] for row in report)
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = [("assign", assignment_pattern, 12), ("access", "(AKIA[A-Z0-9]+)", 18)]
    patterns += [("hex", "([0-9a-f]+)", 16)]
    for row in report:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[1]) >= min_length
        )
        assert row["spans"] == ",".join(label for *_, label in spans)
        assert row["n_assign"] == texts[row["doc_id"]].lower().count('token = "')
        assert row["n_hex"] == row["spans"].count("hex:") and not row["n_random"]
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, folder, tmp_path, monkeypatch
):
    docs, items = table(folder, "documents"), table(folder, "benchmark")
    words = max(
        (doc["text"] for doc in docs if doc["lang"] == "en"),
        key=lambda text: len(set(text.split())),
    )
    words = re.findall(r"\b[a-z]+\b", words)
    clean_text, leak_prefix, secret_prefix = (
        " ".join(words[start:600:3]) for start in range(3)
    )
    injected = {
        1000: clean_text,
        1001: None,
        1002: "совсем другой язык " * 9,
        1003: clean_text,
        1004: "one more " + clean_text,
        1005: f"{leak_prefix} {items[0]['text']}",
        1006: f"{secret_prefix} password: madeUpForTheTest",
    }
    docs += [
        docs[0] | {"doc_id": doc_id, "text": text, "lang": None}
        for doc_id, text in injected.items()
    ]
    for name, rows in (("documents", docs), ("benchmark", items)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, input_df, sf_dir):
            assert input_df.columns == list(docs[0])
            stage_inputs.append(collect_as_dict(input_df, "doc_id", "text"))
            return stage(session, input_df, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    dropped_ids = [
        (before.keys() - after.keys()) & injected.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [{1001, 1002}, {1003, 1004}, {1005}, set()]
    assert (stage_inputs[-1][1000], stage_inputs[-1][1006]) == (
        clean_text,
        f"{secret_prefix} password: [SECRET]",
    )
    assert (
        len(stage_inputs[-1]) > 0.7 * len(docs)
        and {piece.doc_id for piece in pieces} == stage_inputs[-1].keys()
    )
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert sequence_lengths[piece.sequence_id] == piece.offset
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 2048 + 1
    )


def test_written_training_data_excludes_secrets_and_benchmark_items(
    spark, folder, tmp_path
):
    docs = table(folder, "documents")
    items = table(folder, "benchmark")
    for doc in docs[:20]:
        doc["text"] += " password: madeUpForTheTest"
    for doc in docs[20:40]:
        doc["text"] += " " + items[0]["text"]
    write_input_table(tmp_path, "benchmark", items)
    corpus_pipeline.run(
        spark, write_input_table(tmp_path, "documents", docs), f"{tmp_path}/out"
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sequences = [row["input_ids"] for row in table(f"{tmp_path}/out", "sequences")]
    encoded_docs = [
        [*encode(doc["text"]), 0] for doc in table(f"{tmp_path}/out", "documents")
    ]
    assert Counter(chain(*sequences)) == Counter(chain(*encoded_docs))
    decoded = " ".join(map(tokenizer.decode, sequences))
    search_texts = ("[SECRET]", "madeUpForTheTest", items[0]["text"])
    assert [tokenizer.decode(encode(text)) in decoded for text in search_texts] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    english_texts = [
        doc["text"] for doc in table(folder, "documents") if doc["lang"] == "en"
    ]
    words = re.findall(r"\b[a-z]+\b", " ".join(english_texts))
    rng = random.Random(1)
    short_text, long_text = (
        " ".join(rng.choices(words, k=count)) for count in (80, 100_000)
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, short_text),
            (1, short_text),
            (2, long_text),
            (3, None),
            (None, short_text),
        ],
    )
    docs_df = docs_df.selectExpr(
        "*", "string(NULL) lang", "string(NULL) source", "bigint(NULL) n_chars"
    )
    result_df = stage(spark, docs_df, folder)
    per_document_df = result_df.filter("piece = 0") if name == "packing" else result_df
    dropped_ids = {"language_id": [3], "near_duplicates": [1]}.get(name, [])
    retained_ids = [row.doc_id for row in per_document_df.select("doc_id").collect()]
    assert Counter(retained_ids + dropped_ids) == Counter([1, 1, 2, 3, None])
    assert name == "packing" or result_df.columns == docs_df.columns
    assert stage(spark, docs_df.filter("doc_id < 0"), folder).isEmpty()
