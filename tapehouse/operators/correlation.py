"""Exact pairwise correlations within groups of series, without materialising a row per pair.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile. A tile is a bounded-size task
that computes its correlations with a few matrix products and returns only the requested output: the top
matches per series, or a spanning forest of the strongly correlated pairs. Larger groups just produce more tiles.

Input `series` DataFrames have the columns `group`, `name` and `points` (see `vectors.collect_series`).
Correlations are Pearson coefficients over the days on which both series have a value.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapehouse.operators.keys import is_broadcastable, salted_left_join
from tapehouse.operators.ranking import top
from tapehouse.operators.vectors import to_dense_matrix
from tapehouse.runtime import checkpoint_to_shared_dir, distribute_package

# Series per block. A tile holds two or three square matrices of this dimension, at most 32 MB each.
BLOCK_SIZE = 2048
# Tile rows processed at a time, which bounds the memory used by the dozen intermediate sums.
_CHUNK_ROWS = 128

# Round correlations to this many decimals so that floating-point noise doesn't break ties.
_DECIMALS = 12

_EDGE_SCHEMA = pa.schema({"name": pa.string(), "other": pa.string()})
_PAIR_SCHEMA = pa.schema(
    [*_EDGE_SCHEMA, ("shared_days", pa.int64()), ("correlation", pa.float64())]
)


class Tile(NamedTuple):
    """Correlations of the `rows` series with the `columns` series, both sorted by name; NaN if undefined."""

    rows: np.ndarray
    columns: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray
    on_diagonal: bool

    def both_ways(self) -> list["Tile"]:
        """Return the tile and, if it is off-diagonal, its transpose, so that every series appears as a row."""
        transposed = Tile(
            self.columns,
            self.rows,
            self.shared_days.T,
            self.correlation.T,
            self.on_diagonal,
        )
        return [self] if self.on_diagonal else [self, transposed]

    def pairs(self, row_idx: np.ndarray, col_idx: np.ndarray) -> pa.Table:
        correlation = pa.array(self.correlation[row_idx, col_idx], from_pandas=True)
        shared_days = self.shared_days[row_idx, col_idx].astype(np.int64)
        return pa.table(
            [self.rows[row_idx], self.columns[col_idx], shared_days, correlation],
            schema=_PAIR_SCHEMA,
        )


def find_top_correlated_series(
    series: DataFrame, top_n: int, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each series' `top_n` most correlated peers in its group, ranked in `place` with ties broken by name."""

    def select_top_pairs(tile: Tile) -> pa.Table:
        pair_tables = []
        for view in tile.both_ways():
            scores = np.fmax(view.correlation, -np.inf, order="C")
            if view.on_diagonal:
                np.fill_diagonal(scores, -np.inf)
            row_idx = np.arange(len(scores))
            for _ in range(top_n):
                best_idx = scores.argmax(axis=1)
                is_defined = np.isfinite(scores[row_idx, best_idx])
                pair_tables.append(
                    view.pairs(row_idx[is_defined], best_idx[is_defined])
                )
                scores[row_idx, best_idx] = -np.inf
        return pa.concat_tables(pair_tables)

    candidates = _map_tiles(
        _with_group_size(series), select_top_pairs, _PAIR_SCHEMA, min_days, block_size
    )
    return top(candidates, top_n, [desc("correlation"), "other"], per=["name"])


def find_spanning_edges(
    series: DataFrame, threshold: float, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`name`, `other`) spanning the components formed by correlations of at least `threshold`.

    Each tile emits fewer edges than it has series, even if all of them are perfectly correlated.
    """

    def build_star_edges(tile: Tile) -> pa.Table:
        names, roots = [], []
        for row_mask, col_mask in _find_bipartite_components(
            tile.correlation >= threshold
        ):
            root, *leaves = sorted({*tile.rows[row_mask], *tile.columns[col_mask]})
            names += leaves
            roots += [root] * len(leaves)
        return pa.table([names, roots], schema=_EDGE_SCHEMA)

    return _map_tiles(
        _with_group_size(series), build_star_edges, _EDGE_SCHEMA, min_days, block_size
    )


def correlation_matrix(series: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each group's full correlation matrix, one row per cell. Intended for reports on small groups."""

    def select_all_pairs(tile: Tile) -> pa.Table:
        views = tile.both_ways()
        return pa.concat_tables(
            view.pairs(*np.indices(view.correlation.shape).reshape(2, -1))
            for view in views
        )

    with_sizes = series.withColumn(
        "group_size", count("*").over(Window.partitionBy("group"))
    )
    return _map_tiles(with_sizes, select_all_pairs, _PAIR_SCHEMA, 2, block_size)


def _with_group_size(series: DataFrame) -> DataFrame:
    """Add `group_size` using a broadcast or salted join, to avoid a skewed shuffle on the group key."""
    series = checkpoint_to_shared_dir(series)
    group_sizes = checkpoint_to_shared_dir(
        series.groupBy("group").agg(count("*").alias("group_size"))
    )
    if is_broadcastable(group_sizes.count()):
        return series.join(broadcast(group_sizes), "group")
    return salted_left_join(series, group_sizes, "group", "name")


def _map_tiles(
    series: DataFrame,
    reducer: Callable[[Tile], pa.Table],
    schema: pa.Schema,
    min_days: int,
    block_size: int,
) -> DataFrame:
    """Replicate each series, as day and value arrays, to its block's tiles and apply `reducer` to each tile."""
    distribute_package(series.sparkSession)
    num_blocks = ceil(col("group_size") / block_size)
    exploded = series.select(
        "group",
        "name",
        "points.day",
        "points.value",
        pmod(xxhash64("name"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    tile_key = {"low": least("block", "partner"), "high": greatest("block", "partner")}

    def process_tile(tile_series: pa.Table) -> pa.Table:
        tile = _correlate_tile(tile_series.sort_by("name"), min_days)
        return reducer(tile) if tile.correlation.size else schema.empty_table()

    return (
        exploded.withColumns(tile_key)
        .groupBy("group", "low", "high")
        .applyInArrow(process_tile, from_arrow_schema(schema))
    )


def _correlate_tile(tile_series: pa.Table, min_days: int) -> Tile:
    block, low, high = (
        tile_series[name].to_numpy() for name in ("block", "low", "high")
    )
    names = tile_series["name"].to_numpy()
    values = to_dense_matrix(
        tile_series["day"].combine_chunks(), tile_series["value"].combine_chunks()
    )
    shared_days, correlation = pairwise_correlation(
        values[block == low], values[block == high], min_days
    )
    on_diagonal = bool(low[0] == high[0])
    if on_diagonal:
        correlation = np.minimum(correlation, correlation.T)
    return Tile(
        names[block == low], names[block == high], shared_days, correlation, on_diagonal
    )


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and correlation for each pair of `left` and `right` rows, skipping NaN days.

    Sums over shared days are matrix products with the other side's validity mask. Series are centred on their
    median first: unlike the mean it is robust to price spikes, which avoids cancellation in the sums of squares.
    """
    shape = (len(left), len(right))
    centered_right = _center_on_median(right)
    counts = np.empty(shape, dtype=np.int32)
    correlation = np.empty(shape)
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        counts[chunk], correlation[chunk] = _correlate_chunk(
            *_center_on_median(left[chunk]), *centered_right, min_days
        )
    return counts, correlation


def _center_on_median(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each row's median and fill missing values with zero. Return the result and a validity mask."""
    return np.nan_to_num(
        series - np.nanmedian(series, axis=1, keepdims=True)
    ), np.isfinite(series).astype(float)


def _correlate_chunk(
    x: np.ndarray,
    left_mask: np.ndarray,
    y: np.ndarray,
    right_mask: np.ndarray,
    min_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    counts = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    scaled_sq_x = counts * (x * x @ right_mask.T)
    scaled_sq_y = counts * (left_mask @ (y * y).T)
    scaled_var_x = scaled_sq_x - sum_x * sum_x
    scaled_var_y = scaled_sq_y - sum_y * sum_y
    # Rounding error in a constant series' variance is far below this fraction of its mean square.
    is_defined = (
        (counts >= min_days)
        & (scaled_var_x > 1e-12 * scaled_sq_x)
        & (scaled_var_y > 1e-12 * scaled_sq_y)
    )
    denominator = np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, np.nan))
    return counts, ((counts * (x @ y.T) - sum_x * sum_y) / denominator).round(
        _DECIMALS
    ).clip(-1, 1)


def _find_bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column masks of each connected component of a bipartite graph, by breadth-first search."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        unvisited_before = unvisited.copy()
        col_mask = np.zeros(adjacency.shape[1], dtype=bool)
        frontier = unvisited.argmax(keepdims=True)
        while frontier.size:
            unvisited[frontier] = False
            new_cols = adjacency[frontier].any(axis=0) & ~col_mask
            col_mask |= new_cols
            frontier = np.flatnonzero(adjacency[:, new_cols].any(axis=1) & unvisited)
        yield unvisited_before & ~unvisited, col_mask
