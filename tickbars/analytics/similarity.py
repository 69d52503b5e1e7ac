"""Market-wide similarity search using locality-sensitive hashing (LSH) to avoid an all-pairs comparison.

Each return vector is hashed with random hyperplane projections (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). Symbols that share a bucket
in any band are filtered by compact SimHash signatures, which avoids shuffling the full series for each band.
The remaining candidates are verified exactly, so false negatives are possible but false positives are not.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.series import (
    SeriesBatch,
    collect_series,
    map_series,
    register_pickle_by_value,
)
from tickbars.operators.tiles import BLOCK_SIZE, Tile, compare_in_tiles
from tickbars.storage.scratch import materialize

register_pickle_by_value(__name__)

BUCKET_SIZE = 250
MIN_BITS = 4
SEED = 7

SIGNATURE_BITS = 1024

# Prune a pair if its Hamming distance is over this many standard deviations above that expected at the threshold.
SIGNATURE_DEVIATIONS = 4


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of bands (hash tables) and of bits (hyperplanes) per band."""

    bands: int
    bits: int

    @classmethod
    def for_search(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "Banding":
        """Choose enough bits to keep buckets small and enough bands to meet `miss_rate` for pairs at `threshold`."""
        bits = max(MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / BUCKET_SIZE)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(
                math.log(miss_rate) / math.log1p(-min(collision_prob, 1 - miss_rate))
            ),
            bits,
        )


def _compute_lsh_buckets(batch: SeriesBatch, banding: Banding) -> dict:
    days, vectors = batch.matrix(0.0)
    # Seed by day so that every task uses the same hyperplanes, regardless of which days its series cover.
    num_planes = SIGNATURE_BITS + banding.bands * banding.bits
    planes = np.stack(
        [
            np.random.default_rng([SEED, day % 2**32]).standard_normal(num_planes)
            for day in days.tolist()
        ]
    )
    bands = np.hsplit(planes[:, SIGNATURE_BITS:], banding.bands)
    buckets = np.column_stack(
        [(vectors @ band > 0) @ (1 << np.arange(banding.bits)) for band in bands]
    )
    offsets = np.arange(len(buckets) + 1, dtype=np.int32) * banding.bands
    signatures = np.packbits(vectors @ planes[:, :SIGNATURE_BITS] > 0, axis=1)
    return {
        "symbol": batch.symbols,
        "signature": pa.array(map(bytes, signatures), pa.binary()),
        "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
    }


def _find_candidate_pairs(tile: Tile, threshold: float) -> dict:
    bits = np.unpackbits(
        np.frombuffer(b"".join(tile.rows["signature"].to_pylist()), np.uint8)
    )
    signs = bits.reshape(-1, SIGNATURE_BITS).astype(np.float32) * 2 - 1
    mismatch_prob = math.acos(threshold) / math.pi
    max_hamming_distance = (
        SIGNATURE_BITS * mismatch_prob
        + SIGNATURE_DEVIATIONS
        * math.sqrt(SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob))
    )
    a, b = np.nonzero(
        tile.pairs & ((SIGNATURE_BITS - signs @ signs.T) / 2 <= max_hamming_distance)
    )
    return {"symbol_a": tile.symbols(a), "symbol_b": tile.symbols(b)}


def _with_cosine_similarity(pairs: DataFrame, series: DataFrame) -> DataFrame:
    norm_sql = "sqrt(aggregate(values, 0d, (total, value) -> total + value * value))"
    vectors = series.selectExpr(
        "symbol", "map_from_arrays(days, values) AS vector", f"{norm_sql} AS length"
    )
    for side in "ab":
        pairs = pairs.join(
            vectors.toDF(*(f"{name}_{side}" for name in vectors.columns)),
            f"symbol_{side}",
        )
    products_sql = "map_values(map_zip_with(vector_a, vector_b, (day, a, b) -> coalesce(a * b, 0)))"
    cosine_sql = f"aggregate({products_sql}, 0d, (total, product) -> total + product) / (length_a * length_b)"
    return pairs.selectExpr(
        "symbol_a", "symbol_b", f"least({cosine_sql}, 1) AS similarity"
    )


def find_similar_symbols(
    returns: DataFrame,
    threshold: float = 0.7,
    clip: float = 0.1,
    min_returns: int = 30,
    miss_rate: float = 0.005,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs whose clipped daily returns (zero on missing days) have a cosine similarity of at least `threshold`."""
    clipped_sql = f"least(greatest(daily_return, -{clip}d), {clip}d)"
    series = materialize(
        collect_series(returns, clipped_sql, min_returns).where(
            "exists(values, value -> value <> 0)"
        )
    )
    banding = Banding.for_search(series.count(), threshold, miss_rate)
    hashed = map_series(
        series,
        partial(_compute_lsh_buckets, banding=banding),
        "symbol string, signature binary, buckets array<bigint>",
    )
    bucketed = materialize(hashed).select(
        "symbol", "signature", F.posexplode("buckets").alias("band", "bucket")
    )
    compare_fn = partial(_find_candidate_pairs, threshold=threshold)
    candidates = compare_in_tiles(
        bucketed,
        ["band", "bucket"],
        compare_fn,
        "symbol_a string, symbol_b string",
        block_size,
    )
    return _with_cosine_similarity(candidates.distinct(), series).where(
        F.col("similarity") >= threshold
    )
