"""Deduplicate passages across documents using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. As in ERA (Mansour et al., 2011), prefixes are
extended until the suffixes under each fit in memory, and every task builds a few of these subtrees.
Their deep internal nodes correspond to repeated passages.

The tree is sparse, because shuffling every suffix with its words would multiply the corpus size by
the window length. Each window selects a content-defined anchor position (a minimizer), and only
suffixes at anchors become leaves. Identical windows have the same anchor, so they map to the same
subtree, where a second tree over the preceding words extends each repeat to the left. A segment is
an anchor together with the windows that selected it; identical segments share a leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    ltrim,
    pmod,
    sequence,
    sha2,
    split,
    struct,
    substring_index,
    unhex,
    xxhash64,
)

from lull.llm.arrays import iter_chunks, lengths_to_offsets, run_lengths, run_starts
from lull.llm.corpus import ROW_KEY, attach, texts, filter_by_ids, join_aggregate
from lull.llm.spans import SPANS_TYPE, covered_length, merge_spans, empty_spans
from lull.llm.suffix_tree import SuffixTree
from lull.llm.words import Words, combine, hash_ngrams, sliding_argmin
from lull.session import materialize, scratch_scope

_LEAF_KEY = ["anchor", "content"]
# Each row is a run of ``count`` leaf windows from offset ``skip``, first seen in document ``source``.
_SOURCES_SCHEMA = "anchor long, content long, skip long, count long, source long"


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 50,
    anchor_words: int = 12,
    group_leaves: int = 20_000,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. ``anchor_words`` (the anchor
    n-gram size) and ``group_leaves`` (leaves per subtree) affect performance, never the result.

    Returns for each row ``doc_id``, ``text`` (spans removed, all other characters preserved),
    ``n_words``, ``spans`` (the maximal removed word ranges, end exclusive) and ``n_removed``.
    Null text is treated as empty. Rows that share an id are not deduplicated against each other,
    and rows with a null id are skipped.
    """
    if not 1 <= anchor_words <= window:
        raise ValueError("anchor_words must lie between 1 and window")
    rows = texts(docs)
    with scratch_scope() as keep:
        segments = _find_candidate_segments(rows, window, anchor_words)
        leaves = materialize(_build_leaves(rows, segments, window))
        partitioned, hot_leaves = partition_by_prefix(
            leaves, anchor_words, group_leaves
        )
        n_groups = leaves.count() // group_leaves + 1
        sources = _search_subtrees(partitioned, n_groups, window)
        if hot_leaves is not None:
            sources = sources.union(_search_hot_anchors(hot_leaves, window))
        duplicates = segments.join(sources, _LEAF_KEY).filter("source < doc_id")
        start = col("start") + col("skip")
        end = start + col("count") + window - 1
        ranges = duplicates.select(*ROW_KEY, start.alias("start"), end.alias("end"))
        spans = keep(merge_spans(ranges, ROW_KEY))
    with_spans = attach(rows, spans, ROW_KEY).select(
        "doc_id", "text", coalesce("spans", empty_spans()).alias("spans")
    )
    deduplicated = with_spans.mapInArrow(
        _remove_spans, f"doc_id long, text string, n_words long, spans {SPANS_TYPE}"
    )
    return deduplicated.withColumn("n_removed", covered_length(col("spans")))


def _find_candidate_segments(
    rows: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents; only these can be duplicates.

    A segment covers ``windows`` windows from word offset ``start``. Its anchor is at word offset
    ``start + lead``.
    """

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            hashes = words.hashes()
            starts = words.windows(window)
            ngram_hashes = hash_ngrams(hashes, anchor_words)
            window_hashes = hash_ngrams(hashes, window)
            anchors = sliding_argmin(ngram_hashes, window - anchor_words + 1)[starts]
            runs = run_starts(anchors)
            first_word = starts[runs]
            count = run_lengths(runs, len(starts))
            # The first and last windows together cover the whole segment.
            segment_hashes = combine(
                window_hashes[first_word], window_hashes[first_word + count - 1]
            )
            row_indices = words.text_of(first_word)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in ROW_KEY},
                    "anchor": ngram_hashes[anchors[runs]].view(np.int64),
                    "content": combine(segment_hashes, count.view(np.uint64)).view(
                        np.int64
                    ),
                    "start": first_word - words.first[row_indices],
                    "windows": count,
                    "lead": anchors[runs] - first_word,
                }
            )

    columns = [*ROW_KEY, *_LEAF_KEY, "start", "windows", "lead"]
    with scratch_scope() as keep:
        segments = materialize(
            rows.mapInArrow(extract_segments, ", ".join(f"{n} long" for n in columns))
        )
        in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("spread")
        shared_anchors = (
            segments.groupBy("anchor").agg(in_multiple_docs).filter("spread")
        )
        return keep(join_aggregate(segments, shared_anchors, "anchor", "left_semi"))


def _build_leaves(rows: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """Build one leaf per distinct segment, split at the anchor into ``before`` and ``suffix``.

    The words are read from ``first_doc``, the lowest-id document that contains the segment.
    """

    def extract_leaf_text(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, targets = Words(chunk["text"]), chunk["wanted"].flatten()
            row_indices = pc.list_parent_indices(chunk["wanted"]).to_numpy()
            start, count, lead = (
                targets.field(n).to_numpy() for n in ("start", "windows", "lead")
            )
            first_word = words.first[row_indices] + start
            suffix = words.phrases(first_word + lead, count + window - 1 - lead)
            yield pa.record_batch(
                {
                    **{
                        name: targets.field(name)
                        for name in (*_LEAF_KEY, "windows", "lead")
                    },
                    "first_doc": chunk["doc_id"].take(row_indices),
                    "before": pc.binary_join(words.phrases(first_word, lead), " "),
                    "suffix": pc.binary_join(suffix, " "),
                }
            )

    first_location = F.min(struct(*ROW_KEY, "start", "windows", "lead")).alias("place")
    first_occurrences = (
        segments.groupBy(*_LEAF_KEY).agg(first_location).select(*_LEAF_KEY, "place.*")
    )
    targets = collect_list(struct(*_LEAF_KEY, "start", "windows", "lead")).alias(
        "wanted"
    )
    targets_by_doc = materialize(first_occurrences.groupBy(*ROW_KEY).agg(targets))
    source_docs = filter_by_ids(rows, targets_by_doc.select("doc_id")).join(
        targets_by_doc, ROW_KEY
    )
    long_fields = ", ".join(
        f"{name} long" for name in (*_LEAF_KEY, "windows", "lead", "first_doc")
    )
    return source_docs.mapInArrow(
        extract_leaf_text, f"{long_fields}, before string, suffix string"
    )


def partition_by_prefix(
    leaves: DataFrame, longest: int, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each leaf a ``prefix`` of its ``suffix`` shared by at most ``capacity`` leaves.

    Prefixes start at one word and double in length while over capacity. Returns the partitioned
    leaves and those still over capacity at ``longest`` words (``None`` if there are none).
    """
    partitioned, length = [], 1
    while True:
        leaves = leaves.withColumn("prefix", substring_index("suffix", " ", length))
        hot_prefixes = materialize(
            leaves.groupBy("prefix").count().filter(col("count") > capacity)
        )
        if hot_prefixes.isEmpty():
            return reduce(DataFrame.unionByName, partitioned, leaves), None
        partitioned.append(leaves.join(hot_prefixes, "prefix", "left_anti"))
        leaves = materialize(leaves.join(hot_prefixes, "prefix", "left_semi"))
        if length == longest:
            return reduce(DataFrame.unionByName, partitioned), leaves
        length = min(2 * length, longest)


def _search_subtrees(leaves: DataFrame, n_groups: int, window: int) -> DataFrame:
    """Hash prefixes into groups and find every window's source document in its group's tree."""
    group = pmod(xxhash64("prefix"), lit(n_groups))
    grouped = leaves.withColumn("group", group).drop("prefix").groupBy("group")
    return grouped.applyInArrow(
        lambda table: _find_window_sources(table, window), _SOURCES_SCHEMA
    )


def _find_window_sources(leaves: pa.Table, window: int) -> pa.Table:
    """Return the lowest document id containing each window, run-length encoded per leaf."""
    forward = SuffixTree(leaves["suffix"].combine_chunks())
    backward = SuffixTree(leaves["before"].combine_chunks(), backwards=True)
    count, lead, first_doc = (
        leaves[n].to_numpy() for n in ("windows", "lead", "first_doc")
    )
    window_offsets = lengths_to_offsets(count)
    source = np.empty(window_offsets[-1], np.int64)
    for n_left in range(lead.max() + 1):
        # Windows starting n_left words before an anchor are equal if they match in both trees.
        active_leaves = np.flatnonzero((n_left <= lead) & (lead - n_left < count))
        pair_keys = forward.nodes_at(window - n_left) * (
            len(leaves) + 1
        ) + backward.nodes_at(n_left)
        unique_keys, key_indices = np.unique(
            pair_keys[active_leaves], return_inverse=True
        )
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, key_indices, first_doc[active_leaves])
        source[window_offsets[active_leaves] + lead[active_leaves] - n_left] = (
            min_doc_ids[key_indices]
        )

    leaf_indices = np.repeat(np.arange(len(leaves)), count)
    runs = run_starts(leaf_indices, source)
    return pa.table(
        {
            **{name: leaves[name].take(leaf_indices[runs]) for name in _LEAF_KEY},
            "skip": runs - window_offsets[leaf_indices[runs]],
            "count": run_lengths(runs, len(source)),
            "source": source[runs],
        }
    )


def _search_hot_anchors(leaves: DataFrame, window: int) -> DataFrame:
    """Find window sources for skewed anchors with more distinct segments than fit in a subtree.

    Suffixes start at each window instead of at the anchor, so the prefix can extend to the whole
    window. Every subtree is then a single node, which can be resolved with partial aggregation.
    """
    words = split(ltrim(concat_ws(" ", "before", "suffix")), " ")
    skip = explode(sequence(lit(0), col("windows") - 1)).alias("skip")
    window_hash = sha2(array_join(F.slice("words", col("skip") + 1, window), " "), 256)
    windows = (
        leaves.withColumn("words", words)
        .select(*_LEAF_KEY, "first_doc", "words", skip)
        .select(*_LEAF_KEY, "first_doc", "skip", unhex(window_hash).alias("prefix"))
    )
    sources = windows.groupBy("prefix").agg(F.min("first_doc").alias("source"))
    count = lit(1).cast("long").alias("count")
    return join_aggregate(windows, sources, "prefix").select(
        *_LEAF_KEY, "skip", count, "source"
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        text_bytes = chunk["text"].cast(pa.binary()).to_pylist()
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            boundaries = [
                pos
                for span in spans
                for pos in words.byte_span(row, span["start"], span["end"])
            ]
            retained_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], None])
            text_bytes[row] = b"".join(
                text_bytes[row][start:end] for start, end in retained_ranges
            )
        text = pa.array(text_bytes, pa.binary()).view(pa.string())
        columns = [chunk["doc_id"], text, words.counts, chunk["spans"]]
        yield pa.record_batch(columns, names=["doc_id", "text", "n_words", "spans"])
