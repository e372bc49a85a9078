"""Pack documents into training sequences of equal length and similar cost.

Attention does not cross document boundaries, so a sequence of a few long pieces costs more to train
on than one of many short pieces. Pieces are therefore placed longest first, each into the
lowest-cost sequence with enough free space. Each task tokenises and packs its own partition in
pools of bounded size, so neither text nor tokens are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lull.llm.arrays import iter_chunks
from lull.llm.corpus import texts
from lull.llm.tokens import TextEncoder, WordEncoder

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INT_COLUMNS),
        ("cost", pa.float64()),
        ("ids", pa.binary()),
    ]
)
_SEQUENCE_BITS_PER_TASK = 33
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class CostModel:
    """The training cost of a piece: ``linear * length + quadratic * length ** 2``.

    A transformer layer of width ``d`` takes about ``24 d²`` operations per token and ``4 d``
    per token pair. The defaults use their ratio at a width of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, length: int) -> float:
        """Return the cost of a piece of ``length`` tokens."""
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """An item's slice of ``length`` tokens from ``start``, assigned to ``offset`` in a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    cost: CostModel = CostModel(),
    by_word: bool = False,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0), ``cost`` and
    ``ids`` (little-endian unsigned 32-bit). Each pool of about ``pool_tokens`` tokens needs less
    than one sequence of padding. Sequence ids are unique but not consecutive. The layout depends
    on each input partition's contents but not on row order, so task retries are deterministic.

    ``tokenizer_file`` is read on the driver. ``by_word`` is for tokenizers with end-of-word
    markers; see :class:`WordEncoder`. ``end_id`` is appended to every document and is the only
    token of a null or empty text. Duplicate rows are each packed; rows with a null id are skipped.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = (WordEncoder if by_word else TextEncoder)(
                state["definition"]
            )
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
        for pool in _iter_token_pools(batches, state["encoder"], end_id, pool_tokens):
            placements = plan_balanced_placements(
                [len(ids) for _, ids in pool], capacity, cost
            )
            for batch_start in range(0, len(placements), _PIECES_PER_BATCH):
                batch_placements = placements[
                    batch_start : batch_start + _PIECES_PER_BATCH
                ]
                yield _build_piece_batch(pool, batch_placements, base_sequence_id, cost)
            base_sequence_id += placements[-1].sequence + 1

    sorted_docs = (
        texts(docs).select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack` into ``sequence_id, doc_ids, lengths, cost, ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("cost").alias("cost")
    )
    return grouped.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        "cost",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def plan_balanced_placements(
    lengths: Sequence[int], capacity: int, cost: CostModel
) -> list[Placement]:
    """Pack items into the fewest sequences and return placements sorted by sequence and offset.

    The longest item is assigned to the lowest-cost sequence it fits in. If it fits in none, it
    fills the sequence with the most free space and the remainder is requeued. Ties are broken by
    the lower item and sequence index.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths are non-increasing, so a sequence that fits one item also fits any later one.
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while pending:
        neg_length, item, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_free_space, total_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, -neg_free_space))
        total_cost, sequence, free_space = heapq.heappop(cost_heap)
        n_placed = min(length, free_space)
        placements.append(
            Placement(item, start, n_placed, sequence, capacity - free_space)
        )
        if n_placed < free_space:
            heapq.heappush(
                space_heap,
                (n_placed - free_space, total_cost + cost.of(n_placed), sequence),
            )
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, item, start + n_placed))
    return sorted(
        placements, key=lambda placement: (placement.sequence, placement.offset)
    )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield lists of ``(doc_id, ids)`` with about ``pool_tokens`` tokens per list."""
    end_token = np.array([end_id], "<u4")
    pool, n_tokens = [], 0
    for chunk in iter_chunks(batches):
        encoded, counts = encoder.encode(chunk["text"])
        ids_by_doc = np.split(encoded, np.cumsum(counts)[:-1])
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), ids_by_doc):
            pool.append(
                (doc_id, np.concatenate([ids, end_token], dtype=end_token.dtype))
            )
            n_tokens += len(ids) + 1
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_piece_batch(
    pool: list[tuple[int, np.ndarray]],
    placements: list[Placement],
    base_sequence_id: int,
    cost: CostModel,
) -> pa.RecordBatch:
    rows = []
    for item, start, length, sequence, offset in placements:
        doc_id, ids = pool[item]
        int_values = (
            doc_id,
            start,
            length,
            len(ids),
            base_sequence_id + sequence,
            offset,
        )
        rows.append(
            (*int_values, cost.of(length), ids[start : start + length].tobytes())
        )
    return pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
