"""End-to-end tests covering each corpus pipeline stage. All texts and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from lull.session import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    frame,
    generate_words,
)
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    rows = [(doc_id, text, None, None, None) for doc_id, text in docs]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input rows of each stage, keyed by stage name."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def stage_spy(spark, docs, sf_dir):
            assert docs.columns == [
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
                *CONFLICTING_COLUMNS,
            ]
            stage_inputs[name] = collect_tuples(docs)
            return stage(spark, docs, sf_dir)

        return name, stage_spy

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_drops_flagged_documents_and_packs_clean_documents(spark, tmp_path, inputs):
    rng = random.Random(8)
    words_by_id = {doc_id: generate_words(rng, 150) for doc_id in range(100)}
    for doc_id in range(20):
        words_by_id[doc_id][10::30] = ["zlurt"] * 5
    passage = generate_words(rng, 12)
    words_by_id |= {
        100: words_by_id[30],
        101: apply_random_edits(rng, words_by_id[31], 1),
        102: generate_words(rng, 40) + passage,
    }
    words_by_id |= {
        103: ["write", "to", "ann@example.com"],
        104: generate_words(rng, 100_000),
    }
    docs = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    docs += [(105, None), (106, ""), (107, ""), docs[50], (None, "no id")]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 100)]
    write_tables(spark, tmp_path, docs, labels, [(1, " ".join(passage))])

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    ids_per_stage = [{row[0] for row in rows} for rows in inputs.values()]
    dropped_ids = [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [{None, *range(20)}, {100, 101}, {102}, set()]
    changed_rows = [row for row in inputs["packing"] if row[1] != dict(docs)[row[0]]]
    assert [(row[0], "ann@" in row[1], row[4]) for row in changed_rows] == [
        (103, False, 24)
    ]
    assert {row[5:] for row in inputs["packing"]} == {(7,) * len(CONFLICTING_COLUMNS)}
    assert collect_tuples(packed_df.filter("start = 0"), "doc_id") == [
        row[:1] for row in inputs["packing"]
    ]


def test_empty_inputs_return_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
