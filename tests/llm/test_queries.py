"""Test the built-in corpus queries on the sample tables against Python reference implementations."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lull.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, frame, tokenizer_file
from tests.support import collect_dicts


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_tables):
    return [(row["doc_id"], row["text"]) for row in sample_tables["documents"]]


@pytest.fixture
def run(spark, sample_tables):
    return lambda query: query(spark, sample_tables.folder)


def test_packed_pieces(run, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = collect_dicts(run(queries.packed_pieces))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in docs
    }
    for piece in pieces:
        doc_token_ids = np.array(token_ids[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[piece["start"] :][: piece["length"]]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len({piece["sequence_id"] for piece in pieces}) == -(-total_tokens // 2048)


def test_page_texts(run, sample_tables):
    expected = {}
    for page in sample_tables["pages"]:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert collect_by_id(run(queries.page_texts), "url", "text", "n_chars") == expected


def test_benchmark_overlap(run, docs, sample_tables):
    items = [(row["item_id"], row["text"]) for row in sample_tables["benchmark"]]
    result = run(queries.benchmark_overlap)
    assert collect_by_id(result, *result.columns[1:]) == {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in brute_force.contamination(
            docs, items
        ).items()
    }


def test_near_duplicate_groups(run, docs):
    actual = collect_by_id(
        run(queries.near_duplicate_groups), "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_groups(docs)


def test_repeated_passages(run, docs):
    assert collect_by_id(
        run(queries.repeated_passages), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, (n_words, retained_words) in brute_force.without_repeats(
            docs
        ).items()
    }


def test_secret_spans(run, docs):
    result = run(queries.secret_spans)
    actual = collect_by_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in docs:
        *counts, digest, actual_spans = actual[doc_id]
        spans = brute_force.find_high_confidence_secrets(text, whole_matches=True)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            "".join(expected_spans).count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(actual_spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # All credentials in this test are fake.
    spans_by_text = {
        '😀 Token = "abcdef"': "assign:2:17",
        "token=abc passwd: abcdefg": "assign:10:25",
        "secret=" + "ab12" * 6: "assign:0:31,hex:7:31",
        "0" * 23 + "apikey=AKIA" + "Z" * 16: "hex:0:24,assign:23:50,access:30:50",
        None: "",
    }
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(spans_by_text)]
    docs_df = frame(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(
        queries.secret_spans(spark, str(tmp_path)), "spans", "base_sha256"
    )
    assert actual == {
        doc_id: (spans, sha256(spans))
        for doc_id, spans in enumerate(spans_by_text.values())
    }


def test_archived_pages(run, sample_tables):
    payloads = {
        page["page_id"]: page["html"].encode() for page in sample_tables["pages"]
    }
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = {}
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        expected[page_id] = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        )
    result = run(queries.archived_pages)
    assert collect_by_id(result, *result.columns[1:]) == expected


def test_archived_duplicates_refer_to_response_record(spark, tmp_path):
    pages_df = spark.range(4).selectExpr(
        "id page_id", "'u' url", "repeat('é', 500 * sign(id)) html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result = queries.archived_pages(spark, str(tmp_path))
    assert collect_by_id(result, "payload_bytes", "record_type", "refers_to") == {
        0: (0, "response", None),
        **dict.fromkeys((1, 2), (1000, "revisit", 3)),
        3: (1000, "response", None),
    }


def test_toxicity_scores(run, docs, sample_tables):
    actual = collect_by_id(run(queries.toxicity_scores), "held_out", "predicted")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        len(actual) == len(docs)
        and {doc_id for doc_id in actual if actual[doc_id][0]} == held_out_ids
    )
    labels = [row for row in sample_tables["labels"] if row["doc_id"] in held_out_ids]
    y_true, y_pred = np.array(
        [(row["toxic"], actual[row["doc_id"]][1]) for row in labels]
    ).T
    assert (
        y_true @ y_pred >= 0.7 * y_true.sum() and y_true @ y_pred >= 0.85 * y_pred.sum()
    )


def test_pseudonymized_documents(run, docs):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    actual = collect_by_id(run(queries.pseudonymized_documents), "text")
    replacements = set()
    for doc_id, text in docs:
        (pseudonymized_text,) = actual[doc_id]
        assert pii_pattern.split(pseudonymized_text) == pii_pattern.split(text)
        replacements.update(
            zip(pii_pattern.findall(text), pii_pattern.findall(pseudonymized_text))
        )
    originals, surrogates = map(set, zip(*replacements))
    assert len(originals) == len(surrogates) == len(
        replacements
    ) and originals.isdisjoint(surrogates)


def test_embedding_groups(run, sample_tables):
    vectors = [(row["vec_id"], row["embedding"]) for row in sample_tables["embeddings"]]
    roots = brute_force.components(
        dict(vectors), brute_force.find_cosine_pairs(vectors)
    )
    assert collect_by_id(run(queries.embedding_groups), "component_id") == {
        vec_id: (roots[vec_id],) for vec_id in roots
    }
