"""Return correlations and co-movement clusters within peer groups."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.graphs import connected_components
from tickbars.operators.series import collect_series, register_pickle_by_value
from tickbars.operators.tiles import BLOCK_SIZE, Tile, compare_in_tiles
from tickbars.operators.totals import with_group_total
from tickbars.storage.scratch import materialize

register_pickle_by_value(__name__)

MIN_COMMON_DAYS = 30


def _build_peer_series(
    returns: DataFrame, listings: DataFrame, min_days: int
) -> DataFrame:
    peer_groups = listings.where("peer_group IS NOT NULL").select(
        "symbol", "peer_group"
    )
    return materialize(
        collect_series(returns, "daily_return", min_days).join(peer_groups, "symbol")
    )


def _pearson_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Pearson correlation of two series over their common days, or NaN if either is constant on them."""
    both_present = ~np.isnan(x + y)
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _correlate_tile(tile: Tile, min_days: int) -> tuple[np.ndarray, ...]:
    """Return both row indices, the common day count and the correlation for pairs sharing at least `min_days` days."""
    _, returns = tile.series.matrix(np.nan)
    present = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    counts = present @ present.T
    sums = centred @ present.T
    sum_squares = centred**2 @ present.T

    a, b = np.nonzero(tile.pairs & (counts >= min_days))
    common_days = counts[a, b]
    sq_dev_a = sum_squares[a, b] - sums[a, b] ** 2 / common_days
    sq_dev_b = sum_squares[b, a] - sums[b, a] ** 2 / common_days
    co_moment = (centred @ centred.T)[a, b] - sums[a, b] * sums[b, a] / common_days
    # These differences suffer catastrophic cancellation when a series is nearly constant on the common days.
    is_stable = (sq_dev_a > 1e-4 * sum_squares[a, b]) & (
        sq_dev_b > 1e-4 * sum_squares[b, a]
    )
    correlation = np.where(
        is_stable,
        co_moment / np.sqrt(np.where(is_stable, sq_dev_a * sq_dev_b, 1)),
        np.nan,
    )
    for pair_idx in np.flatnonzero(
        ~is_stable & (sum_squares[a, b] > 0) & (sum_squares[b, a] > 0)
    ):
        correlation[pair_idx] = _pearson_correlation(
            returns[a[pair_idx]], returns[b[pair_idx]]
        )
    return a, b, common_days.astype(np.int64), np.clip(correlation, -1, 1)


def _correlation_rows(tile: Tile, min_days: int) -> dict:
    a, b, common_days, correlation = _correlate_tile(tile, min_days)
    return {
        "symbol_a": tile.symbols(a),
        "symbol_b": tile.symbols(b),
        "peer_group": tile.rows["peer_group"].take(a),
        "common_days": common_days,
        "correlation": pa.array(correlation, from_pandas=True),
    }


def compute_peer_correlations(
    returns: DataFrame,
    listings: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute pairwise correlations within each peer group, over the days on which both symbols have a return."""
    schema = "symbol_a string, symbol_b string, peer_group string, common_days bigint, correlation double"
    compare_fn = partial(_correlation_rows, min_days=min_days)
    return compare_in_tiles(
        _build_peer_series(returns, listings, min_days),
        ["peer_group"],
        compare_fn,
        schema,
        block_size,
    )


def _spanning_forest_edges(tile: Tile, min_days: int, threshold: float) -> dict:
    """Return at most one edge per symbol, to the smallest symbol in its connected component within the tile."""
    a, b, _, correlation = _correlate_tile(tile, min_days)
    a = a[correlation >= threshold]
    b = b[correlation >= threshold]
    roots = np.arange(tile.rows.num_rows)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"a": tile.symbols(non_roots), "b": tile.symbols(roots[non_roots])}


def find_comovement_clusters(
    returns: DataFrame,
    listings: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster symbols into connected components, linking peers whose correlation is at least `threshold`.

    Each tile emits only a spanning forest, which preserves its components without emitting every correlated pair.
    """
    compare_fn = partial(_spanning_forest_edges, min_days=min_days, threshold=threshold)
    series = _build_peer_series(returns, listings, min_days)
    edges = compare_in_tiles(
        series, ["peer_group"], compare_fn, "a string, b string", block_size
    )
    members = connected_components(edges).selectExpr(
        "node AS symbol", "root AS cluster_symbol"
    )
    return with_group_total(
        members, ["cluster_symbol"], F.count("*").alias("cluster_size")
    )
