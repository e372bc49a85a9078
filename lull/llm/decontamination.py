"""Detect benchmark contamination in training documents using winnowing.

The k-gram with the minimum hash in each window of words is a fingerprint (Schleimer, Wilkerson and
Aiken, 2003). Identical windows select the same k-gram, so joining document and benchmark
fingerprints finds every shared window. Each match is then extended in both directions by comparing
the actual words, and is kept if it covers at least a full window.

A fixed-size bit filter drops fingerprints that cannot be in the benchmark before the join. It is
only an optimization: a larger benchmark raises its false positive rate without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    reverse,
    shiftright,
    size,
    zip_with,
)

from lull.llm.arrays import iter_chunks, run_starts
from lull.llm.corpus import ROW_KEY, texts
from lull.llm.spans import covered_length, merge_spans, empty_spans
from lull.llm.words import ALPHANUMERIC, Words, hash_ngrams, sliding_argmin
from lull.session import materialize, scratch_scope

_FILTER_BITS = 1 << 26
_FINGERPRINT_SCHEMA = (
    "width int, fingerprint long, position long, "
    "before array<string>, gram array<string>, after array<string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find spans in ``doc_id, text`` rows that match a window of a benchmark ``item_id, text`` row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. ``gram`` is the
    fingerprint length in words and only affects performance.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (their ranges,
    end exclusive) and ``item_ids`` (distinct, as sorted strings) for each row. Null and empty texts
    have no words and match nothing. Duplicate documents each get an output row, and documents with
    a null id are dropped. Items with a null id still match but are omitted from ``item_ids``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    with scratch_scope() as persist_result:
        item_fingerprints = materialize(
            _fingerprint_items(benchmark, window, gram).distinct()
        )
        doc_fingerprints = materialize(
            _scan_documents(texts(docs), item_fingerprints, gram)
        )
        doc_lengths = doc_fingerprints.filter(col("fingerprint").isNull()).select(
            *ROW_KEY, "n_words"
        )
        matches = materialize(_extend_matches(doc_fingerprints, item_fingerprints))
        matched_items = matches.groupBy(*ROW_KEY).agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        )
        annotated = doc_lengths.join(
            matched_items.join(merge_spans(matches, ROW_KEY), ROW_KEY), ROW_KEY, "left"
        )
        spans = coalesce("spans", empty_spans())
        return persist_result(
            annotated.select(
                "doc_id",
                "n_words",
                covered_length(spans).alias("n_hit"),
                spans.alias("spans"),
                coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
            )
        )


def _fingerprint_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint each benchmark item, capping the window ``width`` at the item's length."""

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            widths = np.minimum(_words(chunk).counts, window)
            for width in np.unique(widths[widths > 0]).tolist():
                group = chunk.filter(widths == width)
                words = _words(group)
                row_indices, columns = _compute_fingerprints(
                    words, words.hashes(), width, min(gram, width)
                )
                yield pa.record_batch(
                    {"item_id": group["item_id"].take(row_indices), **columns}
                )

    items = benchmark.filter(col("text").isNotNull())
    item_texts = items.select(col("item_id").cast("string"), col("text").cast("string"))
    return item_texts.mapInArrow(winnow, f"item_id string, {_FINGERPRINT_SCHEMA}")


def _scan_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int
) -> DataFrame:
    """Emit the filtered fingerprints and a null-fingerprint row per document in a single pass."""
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints)
    )

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _words(chunk)
            hashes = words.hashes()
            doc_lengths = pa.table(chunk.select(ROW_KEY)).append_column(
                "n_words", [words.counts]
            )
            tables = [doc_lengths]
            for width in widths or [gram]:
                row_indices, columns = _compute_fingerprints(
                    words, hashes, width, min(gram, width), bit_filter.value
                )
                doc_columns = dict(
                    zip(doc_lengths.column_names, doc_lengths.take(row_indices).columns)
                )
                tables.append(pa.table(doc_columns | columns))
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return docs.mapInArrow(
        winnow, f"doc_id long, text_hash long, n_words long, {_FINGERPRINT_SCHEMA}"
    )


def _build_bit_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Set one bit per fingerprint, collecting at most one row per 64-bit block to the driver."""
    slots = item_fingerprints.select(
        pmod("fingerprint", lit(_FILTER_BITS)).cast("int").alias("slot")
    )
    blocks = slots.groupBy(shiftright("slot", 6).alias("block"))
    block_masks = blocks.agg(
        expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")
    ).toArrow()
    bit_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_filter[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return bit_filter


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(pc.ascii_lower(chunk["text"]), ALPHANUMERIC)


def _compute_fingerprints(
    words: Words,
    hashes: np.ndarray,
    width: int,
    gram: int,
    bit_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, dict]:
    """Return each fingerprint's source row index and its columns, including context words."""
    gram_hashes = hash_ngrams(hashes, gram)
    selected = sliding_argmin(gram_hashes, width - gram + 1)[words.windows(width)]
    selected = selected[run_starts(selected)]
    if bit_filter is not None:
        slots = gram_hashes[selected].view(np.int64) & (_FILTER_BITS - 1)
        selected = selected[(bit_filter[slots >> 6] >> (slots & 63)) & 1 == 1]
    row_indices = words.text_of(selected)
    position = selected - words.first[row_indices]
    n_before = np.minimum(position, width - gram)
    n_after = np.minimum(words.counts[row_indices] - position - gram, width - gram)
    return row_indices, {
        "width": np.full(len(selected), width, np.int32),
        "fingerprint": gram_hashes[selected].view(np.int64),
        "position": position,
        "before": words.phrases(selected - n_before, n_before),
        "gram": words.phrases(selected, np.full(len(selected), gram)),
        "after": words.phrases(selected + gram, n_after),
    }


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return ``start``, ``end`` and ``item_id`` for k-gram matches that extend to a full window."""
    renamed_items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    joined = doc_fingerprints.join(
        renamed_items.drop("position"), ["fingerprint", "width", "gram"]
    )
    start = col("position") - _common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    end = (
        col("position")
        + size("gram")
        + _common_prefix_length(col("after"), col("item_after"))
    )
    matches = joined.filter(end - start >= col("width"))
    return matches.select(*ROW_KEY, "item_id", start.alias("start"), end.alias("end"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
