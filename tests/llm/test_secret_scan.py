"""Test secret span detection and classification. All credentials in these tests are fake."""

import random
import string

from lull.llm.secret_scan import scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame

FILE_SCHEMA = "doc_id long, text string, source string, repo string"


def token(seed):
    return "".join(random.Random(seed).sample(string.ascii_letters + string.digits, 24))


def test_high_confidence_spans_match_brute_force(spark):
    rng = random.Random(7)
    fragments = (
        "token PassWord api_key apikey ſecret AKIA A1B2C3D4 0123abcd4567ef".split()
    )
    fragments += ["=", ":", " = ", '"', "'", " ", "\n", "😀", "é", "abc", "."]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token: abcdefg",
        "secret=" + "ab12" * 6,
        "😀 passwd: abcdef " * 5_000,
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    result = scan_secrets(
        frame(spark, [*rows, rows[-2], (None, "token=abcdef", "a", "b")], FILE_SCHEMA)
    )
    actual = {
        doc_id: [
            (finding.kind, finding.start, finding.end)
            for finding in findings
            if finding.certain
        ]
        for doc_id, (findings,) in collect_by_id(result, "findings").items()
    }
    assert actual == {
        doc_id: brute_force.find_high_confidence_secrets(text)
        for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert result.count() == len(rows) + 1


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    locations_by_text = {
        f"token={token(1)}": [("ann", "a"), ("ann", "a"), ("ann", "b"), ("ann", "c")],
        f"token={token(2)}": [("ann", "a"), ("ben", "a"), (None, None)],
        f"token={token(3)}": [("ann", "a"), ("ben", "b")],
        "token=your_token_here": [("ann", "a")],
        f"use ghp_{token(4)}": [("ann", "a")],
        f"use ghp_{token(5)}": [("ann", "a"), ("ben", "b"), ("cat", "c")],
        f"db://app:{token(6)}@host": [("ben", "b")],
        f"x {token(7)}{token(8)}": [("cat", "c")],
    }
    rows = [
        (doc_id, text, *location)
        for doc_id, text in enumerate(locations_by_text)
        for location in locations_by_text[text]
    ]
    actual = collect_by_id(
        scan_secrets(frame(spark, rows, FILE_SCHEMA), repository="repo"), "findings"
    )
    assert [
        [
            (f.kind, f.start, f.end, f.verdict, f.n_owners, f.n_repositories)
            for f in actual[doc_id][0]
        ]
        for doc_id in range(len(locations_by_text))
    ] == [
        [("assign", 6, 30, "live", 1, 3)],
        [("assign", 6, 30, "example", 3, 3)],
        [("assign", 6, 30, "shared", 2, 2)],
        [("assign", 6, 21, "placeholder", 1, 1)],
        [("vendor", 4, 32, "live", 1, 1)],
        [],
        [("url", 9, 33, "live", 1, 1)],
        [("opaque", 2, 50, "live", 1, 1)],
    ]


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(frame(spark, [], FILE_SCHEMA)).isEmpty()
