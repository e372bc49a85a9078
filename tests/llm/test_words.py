"""Test vectorised word helpers and connected components against Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lull.llm import corpus
from lull.llm.arrays import iter_chunks
from lull.llm.components import connected_components
from lull.llm.suffix_tree import SuffixTree
from lull.llm.words import Words, hash_ngrams, sliding_argmin
from lull.session import create_small_dataframe
from tests.llm import brute_force
from tests.support import collect_tuples

TEXTS_STRATEGY = st.lists(st.text("ab \n\x00é😀", max_size=90), min_size=1, max_size=6)


def have_same_equivalence_classes(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = Words(pa.array(["skipped", *texts])[1:])
    tokenized_texts = [brute_force.split(text) for text in texts]
    assert words.phrases(words.first[:-1], words.counts).to_pylist() == tokenized_texts
    expected = [
        ngram
        for tokens in tokenized_texts
        for ngram in brute_force.windows(tokens, ngram_size)
    ]
    assert have_same_equivalence_classes(
        hash_ngrams(words.hashes(), ngram_size)[words.windows(ngram_size)], expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_sliding_argmin_selects_leftmost_minimum(values, width):
    expected = [
        start + window.index(min(window))
        for start, window in enumerate(brute_force.windows(values, width))
    ]
    assert sliding_argmin(np.array(values, np.uint64) << 40, width).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1), min_size=1), st.integers(0, 7), st.booleans()
)
def test_leaves_share_ancestors_up_to_common_prefix_length(suffixes, depth, reverse):
    tree = SuffixTree(pa.array(map(" ".join, suffixes)), reverse)
    paths = [suffix[::-1] if reverse else suffix for suffix in suffixes]
    expected = [
        path[:depth] if len(path) >= depth else n for n, path in enumerate(paths)
    ]
    assert have_same_equivalence_classes(tree.nodes_at(depth), expected)


def test_chunking_preserves_rows_and_order():
    texts = ["a" * length for length in (0, 3, 50, 0, 2, 9, 9, 0)]
    batch = pa.record_batch({"text": texts})
    chunks = list(iter_chunks([batch.slice(0, 0), batch], size=10))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, node) for node in range(1_000, 3_000)),
        (-5, -5),
        (7, 7),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    )
    assert collect_tuples(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_id_joins_return_same_rows_with_and_without_broadcast(spark, monkeypatch):
    docs_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 2), ("d", None)], "text string, id long"
    )
    notes_df = create_small_dataframe(
        spark, [(2, "x"), (9, "y")], "id long, note string"
    )
    for broadcast_limit in (10, 0):
        monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_limit)
        assert collect_tuples(
            corpus.filter_by_ids(docs_df, notes_df.select("id")), "text"
        ) == [("b",), ("c",)]
        assert collect_tuples(corpus.exclude_ids(docs_df, notes_df.select("id"))) == [
            ("a", 1)
        ]
        joined_rows = collect_tuples(
            corpus.attach(docs_df, notes_df, ["id"]), "text", "note"
        )
        assert joined_rows == [("a", None), ("b", "x"), ("c", "x"), ("d", None)]
