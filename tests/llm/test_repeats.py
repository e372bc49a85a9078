"""Test passage deduplication with partitioned suffix trees against a brute-force window search."""

import pytest

from lull.llm.repeats import partition_by_prefix, remove_repeats
from lull.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, frame, generate_mixed_corpus
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "options",
    [{"window": 50}, {"window": 12, "anchor_words": 3, "group_leaves": 8}],
    ids=["production", "crowded"],
)
def test_deduplication_matches_brute_force(spark, options):
    docs = generate_mixed_corpus(6)
    result = remove_repeats(frame(spark, [*docs, docs[0], (None, "one")]), **options)
    actual = collect_by_id(result, "n_words", "n_removed", "text")
    expected = brute_force.without_repeats(docs, options["window"])
    assert {
        doc_id: (n_words, brute_force.split(text))
        for doc_id, (n_words, _, text) in actual.items()
    } == expected
    assert all(
        actual[doc_id][1] == n_words - len(retained_words)
        for doc_id, (n_words, retained_words) in expected.items()
    )
    assert (
        sum(0 < n_removed < n_words for n_words, n_removed, _ in actual.values()) > 50
    )


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    unchanged_docs = [(4, "p q r"), (4, "p q r p q r")]
    docs = [(1, "a b c"), (2, "x\n a  b c d\ty"), (3, "b c d B c d"), *unchanged_docs]
    result = remove_repeats(frame(spark, [*docs, (5, None)]), window=3, anchor_words=2)
    expected = [(1, "a b c"), (2, "x\n  d\ty"), (3, " B c d"), *unchanged_docs, (5, "")]
    assert collect_tuples(result, "doc_id", "text") == expected


def test_extends_prefixes_only_for_oversized_partitions(spark):
    suffixes = [
        "rare a b",
        "the cat sat",
        "the cat ran",
        "the dog sat",
        *["the end now"] * 3,
    ]
    leaves_df = create_small_dataframe(
        spark, [(suffix,) for suffix in suffixes], "suffix string"
    )
    partitioned_df, overflow_df = partition_by_prefix(leaves_df, longest=3, capacity=2)
    assert collect_tuples(partitioned_df.groupBy("prefix").count()) == [
        ("rare", 1),
        ("the cat", 2),
        ("the dog", 1),
    ]
    assert collect_tuples(overflow_df, "suffix") == [("the end now",)] * 3


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(frame(spark, [])).isEmpty()
