"""Cluster documents by the exact Jaccard similarity of their word shingles.

Under any global shingle ordering, two similar sets share a prefix token. Candidates must pass this
prefix filter under several orderings (Rong et al., 2013): the first assigns buckets, the rest prune
the resulting pairs, and only pairs that pass every filter have their full sets compared.

Buckets are never expanded into all pairs. Identical sets are deduplicated first. Each iteration
then compares a few pivots per bucket with members of other components and removes those pivots. A
bucket is done once all its members are in one component. A cluster of near-duplicates therefore
costs about one comparison per member, and a pair is skipped only if it is already connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    log2,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zip_with,
)

from lull.llm.arrays import iter_chunks, to_list_array
from lull.llm.components import connected_components, label
from lull.llm.corpus import broadcast_if_small, texts, filter_by_ids, join_aggregate
from lull.llm.shingles import SLOT_BITS, ShingleSets, get_counter_slots
from lull.session import materialize, scratch_scope

_COUNT_BATCH_SIZE = 1 << 22
_PIVOT_GROWTH = 32
_SHINGLES_PER_EXTRA_TOKEN = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents with ``width``-word shingle sets at least ``percent`` similar.

    ``orders`` is the number of token orderings and only affects performance.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "Needs a positive width, 1 to 100 percent and at least two orders"
            )


def cluster_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``.

    ``component_id`` is the minimum id in the document's connected component. Null, empty and blank
    texts have no shingles and are never linked; see :class:`ShingleSets` for short texts. Rows with
    the same id form one node with their combined links. Rows with a null id are dropped.
    """
    rows = texts(docs).select("doc_id", "text")
    with scratch_scope() as persist_result:
        freq_levels = docs.sparkSession.sparkContext.broadcast(
            _compute_frequency_levels(rows, similarity.width)
        )
        profiles = materialize(_build_profiles(rows, similarity, freq_levels))
        copies = materialize(_find_exact_duplicates(profiles))
        members = materialize(
            _assign_prefix_buckets(profiles, copies, similarity.percent)
        )
        candidates = filter_by_ids(
            rows, materialize(members.select("doc_id").distinct())
        )
        shingle_sets = materialize(
            _build_shingle_sets(candidates, similarity, freq_levels)
        )
        links = copies.select("doc_id", "original")
        components = _link_buckets(members, shingle_sets, links, similarity)
        return persist_result(
            label(profiles.select("doc_id", "n_shingles"), "doc_id", components)
        )


def _compute_frequency_levels(rows: DataFrame, width: int) -> np.ndarray:
    """Return the log2 of the corpus-wide shingle repeat count for each counter slot.

    Tasks only emit shingles that repeat locally, so the unique majority is never shuffled.
    The fixed number of slots bounds the amount of data collected and broadcast.
    """

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
            hashes = np.concatenate(buffer)
            buffer.clear()
            hashes.sort()
            slots, repeats = np.unique(
                get_counter_slots(hashes[1:][hashes[1:] == hashes[:-1]]),
                return_counts=True,
            )
            return pa.record_batch({"slot": slots.astype(np.int32), "times": repeats})

        buffer: list[np.ndarray] = []
        for chunk in iter_chunks(batches):
            buffer.append(ShingleSets(chunk["text"], width).values)
            if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    counts = (
        rows.select("text")
        .mapInArrow(count_repeats, "slot int, times long")
        .groupBy("slot")
    )
    level = floor(log2(F.sum("times"))).cast("tinyint").alias("level")
    frequent_slots = counts.agg(level).filter("level > 0").toArrow()
    freq_levels = np.zeros(1 << SLOT_BITS, np.uint8)
    freq_levels[frequent_slots["slot"].to_numpy()] = frequent_slots["level"].to_numpy()
    return freq_levels


def _build_profiles(
    rows: DataFrame, similarity: SimilarityConfig, freq_levels: Broadcast
) -> DataFrame:
    """Compute each document's set size, set digest and extended prefix under the first ordering."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets(chunk["text"], similarity.width)
            extra_tokens = shingle_sets.sizes // _SHINGLES_PER_EXTRA_TOKEN
            prefix = to_list_array(
                *shingle_sets.prefixes(
                    0, freq_levels.value, similarity.percent, extra_tokens
                )
            )
            columns = [
                chunk["doc_id"],
                shingle_sets.sizes,
                shingle_sets.digests(),
                prefix,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "digest", "prefix"]
            )

    schema = "doc_id long, n_shingles long, digest binary, prefix array<long>"
    return rows.mapInArrow(profile_batches, schema)


def _build_shingle_sets(
    rows: DataFrame, similarity: SimilarityConfig, freq_levels: Broadcast
) -> DataFrame:
    """Build full shingle sets and secondary-ordering prefixes with tokens truncated to 32 bits."""
    secondary_orders = range(1, similarity.orders)

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets(chunk["text"], similarity.width)
            shingles = to_list_array(
                shingle_sets.values.view(np.int64), shingle_sets.sizes
            )
            columns = {"doc_id": chunk["doc_id"], "shingles": shingles}
            for order in secondary_orders:
                tokens, lengths = shingle_sets.prefixes(
                    order, freq_levels.value, similarity.percent
                )
                columns[f"prefix_{order}"] = to_list_array(
                    tokens.astype(np.int32), lengths
                )
            yield pa.record_batch(columns)

    prefix_schema = ", ".join(
        f"prefix_{order} array<int>" for order in secondary_orders
    )
    return rows.mapInArrow(
        shingle_batches, f"doc_id long, shingles array<long>, {prefix_schema}"
    )


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower-id document, ``original``."""
    digests = profiles.filter("n_shingles > 0").select("doc_id", "digest")
    min_id = F.min("doc_id").alias("original")
    group_size = F.count("*").alias("n")
    originals = (
        digests.groupBy("digest").agg(min_id, group_size).filter("n > 1").drop("n")
    )
    return join_aggregate(digests, originals, "digest").filter("doc_id > original")


def _assign_prefix_buckets(
    profiles: DataFrame, copies: DataFrame, percent: int
) -> DataFrame:
    """Return one row per document and prefix token shared with another set.

    Documents whose extended prefix shares too few tokens for any match have only incidental overlap
    and are dropped. The first token two sets share bounds their overlap by the remaining suffix;
    ``max_partner`` is the largest set size that can still match under that bound. ``rarity`` is
    the inverse of the document's mean bucket size.
    """
    duplicate_keys = broadcast_if_small(copies.select("doc_id", "digest"))
    postings = profiles.join(
        duplicate_keys, duplicate_keys.columns, "left_anti"
    ).select(
        "doc_id",
        col("n_shingles").alias("size"),
        posexplode("prefix").alias("position", "token"),
    )
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    min_overlap = expr(f"(size * {percent} + 99) div 100")
    last_position = col("size") - min_overlap
    extra_tokens = floor(col("size") / _SHINGLES_PER_EXTRA_TOKEN)
    doc_window = Window.partitionBy("doc_id")
    rarity = (last_position + extra_tokens + 1) / F.sum("count").over(doc_window)
    max_partner_size = expr(f"(size - position) * {100 + percent} div {percent} - size")
    return (
        join_aggregate(postings, shared_tokens, "token")
        .withColumns(
            {"n_shared": F.count("*").over(doc_window), "rarity": rarity.cast("float")}
        )
        .filter(col("n_shared") > floor(min_overlap / _SHINGLES_PER_EXTRA_TOKEN))
        .filter(col("position") <= last_position)
        .withColumn("max_partner", max_partner_size)
        .drop("n_shared", "position", "count")
    )


def _link_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    links: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute connected components over ``links`` and all matching pairs within the buckets."""
    labelled = members.withColumn("component_id", col("doc_id"))
    for iteration in count():
        buckets = materialize(_choose_pivots(labelled, _PIVOT_GROWTH**iteration - 1))
        pairs = materialize(_generate_pivot_pairs(buckets))
        candidate_sets = filter_by_ids(
            shingle_sets, pairs.select(explode(array("one", "other")).alias("doc_id"))
        )
        matches = materialize(
            _verified(
                _filtered(pairs, candidate_sets), candidate_sets, similarity.percent
            )
        )
        if iteration == 0 or not matches.isEmpty():
            links = connected_components(links.union(matches))
        remaining = buckets.filter("NOT pivot AND NOT exhausted").select(
            members.columns
        )
        if remaining.isEmpty():
            return links
        labelled = label(remaining, "doc_id", links)


def _choose_pivots(members: DataFrame, sample_size: int) -> DataFrame:
    """Filter to members that can still gain a link, and flag each bucket's pivots.

    The member with the lowest ``rarity`` is a pivot. It tends to be a cluster's centre, and so the
    pivot of all its buckets. About ``sample_size`` more are sampled from outside the bucket's
    largest component. The bucket is ``exhausted`` once the sample covers all such members.
    """
    component_stats = members.groupBy("token", "component_id").agg(
        F.count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("most_partner"),
        F.min(struct("rarity", "doc_id")).alias("centre"),
    )
    bucket_stats = component_stats.groupBy("token").agg(
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(struct("n", "component_id")).component_id.alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_partner").alias("most_partner"),
        F.min("centre").doc_id.alias("centre"),
    )
    eligible = join_aggregate(
        members, bucket_stats.filter("outsiders > 0"), "token"
    ).filter("max_partner >= least_size AND size <= most_partner")
    # Sample by doc_id hash so similar-sized buckets pick the same pivots and pairs deduplicate.
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    is_sampled = (col("component_id") != col("largest")) & (
        unit_hash * col("outsiders") < sample_size
    )
    return eligible.select(
        *members.columns,
        (is_sampled | (col("doc_id") == col("centre"))).alias("pivot"),
        (col("outsiders") <= sample_size).alias("exhausted"),
    )


def _generate_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Return distinct pivot-member pairs from different components that pass the size filter."""
    condition = expr(
        "a.token = b.token AND a.component_id != b.component_id"
        " AND a.size <= b.max_partner AND b.size <= a.max_partner"
    )
    pairs = buckets.alias("a").join(buckets.filter("pivot").alias("b"), condition)
    id_columns = ("a.doc_id", "b.doc_id")
    return pairs.select(
        least(*id_columns).alias("one"), greatest(*id_columns).alias("other")
    ).distinct()


def _join_both_sides(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (``doc_id``, value) table to both sides of each pair, as ``mine`` and ``theirs``."""
    left = values.toDF("one", "mine")
    right = values.toDF("other", "theirs")
    return pairs.join(left, "one").join(right, "other")


def _filtered(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the pairs whose prefixes also overlap under every secondary ordering."""
    prefixes = array(
        *(name for name in shingle_sets.columns if name.startswith("prefix_"))
    )
    overlaps = zip_with("mine", "theirs", lambda a, b: size(array_intersect(a, b)) > 0)
    joined = _join_both_sides(pairs, shingle_sets.select("doc_id", prefixes))
    return joined.filter(~array_contains(overlaps, False)).select("one", "other")


def _verified(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, using integer arithmetic."""
    overlap = size(array_intersect("mine", "theirs")).cast("long")
    total_size = size("mine").cast("long") + size("theirs")
    joined = _join_both_sides(pairs, shingle_sets.select("doc_id", "shingles"))
    return joined.filter(overlap * (100 + percent) >= total_size * percent).select(
        "one", "other"
    )
