"""Find near-duplicate embeddings using LSH collision counting on sorted projections.

On any projection, a vector's window contains a fixed fraction of all vectors, so counting over the
full dataset would be quadratic. Random hyperplanes therefore first partition the vectors into cells
of a few hundred, once per hash table. Within a cell, cosine similarity is computed for pairs with
enough collisions. The minimum collision count and number of tables derive from the target recall.

Identical vectors are deduplicated first. Near-duplicates in an oversized cell form a ball: all lie
within half the threshold angle of its centre, so they are linked without pairwise comparison. Large
cells are split into blocks, and each block pair (a tile) is searched in its own task unless both
blocks belong to the ball. Tasks return link counts and a spanning forest instead of the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from lull.llm.arrays import to_list_array
from lull.llm.collisions import (
    LshPlan,
    calibrate,
    count_collisions,
    generate_projection_matrix,
)
from lull.llm.components import connected_components, label
from lull.llm.corpus import join_aggregate
from lull.session import materialize, scratch_scope

_CELL_KEY = ["dimension", "table", "cell"]
_ROUNDING_TOLERANCE = 1e-9


def near_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.98,
    projections: int = 32,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose float64 cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (minimum
    reachable id) and ``kept`` (whether the row has that id) for each row. Pairs below the threshold
    are never linked, pairs exactly at it with probability ``recall``, and identical vectors always.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Rows with the same id form one node with their combined
    links. Rows with a null id are dropped, and extra columns are ignored.
    """
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), "embedding"
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_rows = rows.filter(is_finite & exists("embedding", lambda x: x != 0))
    with scratch_scope() as persist_result:
        agg_exprs = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        deduplicated = materialize(valid_rows.groupBy("embedding").agg(*agg_exprs))
        plan = calibrate(
            deduplicated.count(), threshold, recall, projections, cell_size
        )
        vectors = materialize(_with_cells(deduplicated, plan, seed))
        block_size = 2 * cell_size
        balls = materialize(_find_dense_balls(vectors, block_size, threshold))
        tiles = _tiles(vectors.join(balls, deduplicated.columns, "left"), block_size)
        tile_links = tiles.groupBy(*_CELL_KEY, "low", "high").applyInArrow(
            lambda tile: _search_tile(tile, plan, threshold, seed + 1),
            "vec_id long, links long, root long",
        )
        matches = materialize(tile_links.union(_build_ball_links(balls)))
        originals = deduplicated.filter("copies > 1").withColumnRenamed(
            "vec_id", "original"
        )
        copies = materialize(
            valid_rows.join(originals, "embedding").drop("embedding").distinct()
        )
        forest = matches.select("vec_id", "root").union(
            copies.select("vec_id", "original")
        )
        link_counts = rows.select("vec_id").join(
            _count_links(matches, copies), "vec_id", "left"
        )
        labelled = label(
            link_counts.fillna(0, "n_links"), "vec_id", connected_components(forest)
        )
        return persist_result(
            labelled.withColumn("kept", col("vec_id") == col("component_id"))
        )


def _count_links(matches: DataFrame, copies: DataFrame) -> DataFrame:
    """Count links per id. Exact duplicates inherit the original's links and link to each other."""
    direct_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    duplicates = copies.filter("vec_id != original")
    inherited_counts = duplicates.join(
        direct_counts.toDF("original", "links"), "original"
    )
    partial_counts = direct_counts.union(inherited_counts.select("vec_id", "links"))
    partial_counts = partial_counts.union(copies.select("vec_id", col("copies") - 1))
    return partial_counts.groupBy("vec_id").agg(F.sum("links").alias("n_links"))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_cells(vectors: DataFrame, plan: LshPlan, seed: int) -> DataFrame:
    """Add a ``cells`` column with the vector's cell in each hash table."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimension in np.unique(dimensions).tolist():
                group = batch.filter(dimensions == dimension)
                hyperplanes = generate_projection_matrix(
                    plan.tables * plan.bits, dimension, seed
                )
                signs = _to_scaled_matrix(group["embedding"]) @ hyperplanes > 0
                bits = signs.reshape(len(group), plan.tables, plan.bits)
                cells = bits @ 2 ** np.arange(plan.bits)
                list_lengths = np.full(len(group), plan.tables)
                yield group.append_column(
                    "cells", to_list_array(cells.ravel(), list_lengths)
                )

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def _explode_cells(vectors: DataFrame) -> DataFrame:
    dimension = size("embedding").alias("dimension")
    return vectors.select("*", dimension, posexplode("cells").alias("table", "cell"))


def _find_dense_balls(
    vectors: DataFrame, block_size: int, threshold: float
) -> DataFrame:
    """Find vectors near an oversized cell's lowest-id vector; ``ball`` is the minimum such id."""

    def dot(column: str, other: str) -> Column:
        products = zip_with(column, other, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    exploded = _explode_cells(vectors)
    cells = exploded.groupBy(*_CELL_KEY).agg(
        F.min("vec_id").alias("ball"), count("*").alias("n")
    )
    centres = vectors.select(
        col("vec_id").alias("ball"), col("embedding").alias("centre")
    )
    oversized_cells = materialize(cells.filter(col("n") > block_size)).join(
        centres, "ball"
    )
    norm_product = sqrt(dot("embedding", "embedding") * dot("centre", "centre"))
    cosine = try_divide(dot("embedding", "centre"), norm_product)
    in_ball = cosine.between(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE,
        1 + _ROUNDING_TOLERANCE,
    )
    cell_centres = oversized_cells.groupBy(*_CELL_KEY, "ball").agg(
        F.min("centre").alias("centre")
    )
    ball_members = exploded.join(materialize(cell_centres), _CELL_KEY).filter(in_ball)
    return ball_members.groupBy("embedding", "vec_id", "copies").agg(
        F.min("ball").alias("ball")
    )


def _build_ball_links(balls: DataFrame) -> DataFrame:
    """Count each vector's links to the rest of its ball, using the centre as its root."""
    sizes = balls.groupBy("ball").agg(F.sum("copies").alias("size"))
    return join_aggregate(balls, sizes, "ball").selectExpr(
        "vec_id", "size - copies", "ball"
    )


def _tiles(vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector for every hash table and block pair (``low``, ``high``) it belongs to.

    Each cell has ``outer`` blocks, followed by ``inner`` blocks that hold its largest ball.
    """
    exploded = _explode_cells(vectors)
    largest_ball = F.max(when(col("ball").isNotNull(), struct("count", "ball")))
    ball_size = zeroifnull(largest_ball["count"])
    cells = exploded.groupBy(*_CELL_KEY, "ball").count().groupBy(*_CELL_KEY)
    block_counts = cells.agg(
        largest_ball["ball"].alias("largest"),
        ceil(ball_size / block_size).alias("inner"),
        ceil((F.sum("count") - ball_size) / block_size).alias("outer"),
    )
    n_inner, n_outer = col("inner"), col("outer")
    split_cells = materialize(block_counts.filter((n_inner > 0) | (n_outer > 1)))
    is_inner = col("ball") == col("largest")
    id_hash = F.hash("vec_id")
    block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    replicated = (
        exploded.join(split_cells, _CELL_KEY, "left")
        .fillna({"inner": 0, "outer": 1})
        .filter(n_outer > 0)
        .select(
            *exploded.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_keys).drop("partner")


def _search_tile(
    tile: pa.Table, plan: LshPlan, threshold: float, seed: int
) -> pa.Table:
    """Return the link count and local component root of each vector with links in the tile."""
    tile = tile.sort_by("vec_id")
    table_index, low, high = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    ids, copies, block = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    projected = (
        vectors
        @ generate_projection_matrix(plan.projections, vectors.shape[1], seed)
        / norms[:, None]
    )
    queries = np.flatnonzero(block == low)
    points = np.flatnonzero(block == high)
    collisions = count_collisions(
        projected[queries], projected[points], plan.half_window
    )
    is_candidate = collisions >= plan.min_collisions
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    query_mask = is_candidate.any(axis=1)
    point_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    points = points[point_mask]
    is_candidate = is_candidate[query_mask][:, point_mask]
    # To avoid double counting, keep a pair only in the first table where it shares a cell.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    for earlier_cells in cells.T[:table_index]:
        is_candidate &= earlier_cells[queries, None] != earlier_cells[points]
    balls = (
        tile["ball"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_candidate &= (balls[queries, None] != balls[points]) | (balls[points] < 0)
    cosines = (
        vectors[queries] @ vectors[points].T / np.outer(norms[queries], norms[points])
    )
    query_indices, point_indices = np.nonzero(is_candidate & (cosines >= threshold))
    src = queries[query_indices]
    dst = points[point_indices]

    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[_find_local_roots(len(ids), src, dst)]
    result = pa.table(
        {"vec_id": ids, "links": link_counts.astype(np.int64), "root": roots}
    )
    return result.filter(link_counts > 0)


def _find_local_roots(n_nodes: int, src: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return each node's minimum reachable node, given edges between ``src`` and ``other``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, other), np.minimum(src, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[other]
        src = roots[src[unmerged]]
        other = roots[other[unmerged]]
    return roots
