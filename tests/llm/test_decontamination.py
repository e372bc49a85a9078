"""Test that winnowing finds exactly the same matching windows as a brute-force search."""

import random

import pytest

from lull.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    frame,
    generate_mixed_corpus,
    generate_words,
)
from tests.support import collect_tuples

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_contamination_matches_brute_force(spark, gram):
    rng = random.Random(gram)
    docs = generate_mixed_corpus(gram)
    items = [
        (100, None),
        (101, "?!"),
        (102, "Two, WORDS"),
        (None, "one"),
        (103, "again " * 12),
    ]
    items += [(104, " ".join(generate_words(rng, 14, vocabulary=2))), items[2]]
    longest_doc = max(docs, key=lambda doc: len(doc[1] or ""))
    for item_id, (_, text) in enumerate([*rng.sample(docs, 40), longest_doc]):
        excerpt = brute_force.split(text)[-rng.randrange(3, 40) :]
        items.append(
            (
                item_id,
                "; ".join(apply_random_edits(rng, ["x", *excerpt], 1)).replace(
                    "w", "W"
                ),
            )
        )
    docs_df = frame(spark, [*docs, docs[0], (None, "one")])
    result = find_contamination(docs_df, frame(spark, items, ITEM_SCHEMA), gram=gram)
    actual = collect_by_id(result, "n_words", "spans", "item_ids", "n_hit")
    expected = brute_force.contamination(docs, items)
    assert result.count() == len(docs) + 1
    assert (
        20
        < sum(bool(hit_positions) for _, hit_positions, _ in expected.values())
        < len(docs)
    )
    for doc_id, (n_words, spans, item_ids, n_hit) in actual.items():
        hit_positions = {position for span in spans for position in range(*span)}
        assert (n_words, hit_positions, item_ids) == expected[doc_id]
        assert n_hit == len(hit_positions)


def test_ignores_nine_word_overlap_and_checks_same_id_texts_separately(spark):
    docs_df = frame(spark, [(1, "a b c d e f g h i x"), (1, "x b c d e f g h i j k")])
    result = find_contamination(
        docs_df, frame(spark, [(5, "a b c d e f g h i j k")], ITEM_SCHEMA)
    )
    assert collect_tuples(result, "n_words", "n_hit", "item_ids") == [
        (10, 0, []),
        (11, 10, ["5"]),
    ]


def test_handles_empty_inputs(spark):
    docs_df = frame(spark, [(1, "a b")])
    items_df = frame(spark, [(1, "a b")], ITEM_SCHEMA)
    assert collect_tuples(
        find_contamination(docs_df, items_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
