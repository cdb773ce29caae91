"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element has a weight-rank plane divided into unit squares. Hashing assigns each square a
Poisson-distributed number of darts (random points), identical for all sets. A dart hits a set if it
lies below the element's weight. Each dart maps to one signature coordinate, which keeps the hit
with the lowest rank. The probability that two sets match in a coordinate is then their weighted
Jaccard similarity. Filling `k` coordinates takes only about `k log k` darts, so a set of size `n`
costs O(k log k + n), compared with O(k n) for classic MinHash.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallhouse.llm.batches import mix_hash, ragged_indices, hash_shingles, hash_tokens

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(darts) for darts in range(18)])
_NO_HIT = np.iinfo(np.uint64).max
_RANK_FRACTION_BITS = 40


def weighted_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each text's distinct lower-cased shingles.

    Results are ordered by text. The weight is 1 + floor(log2(count)). With raw counts, a single
    heavily repeated phrase could make unrelated texts look similar.
    """
    text_idx, shingles = hash_shingles(*hash_tokens(pc.utf8_lower(texts)), size)
    _, first_idx, counts = np.unique(
        mix_hash(shingles, text_idx), return_index=True, return_counts=True
    )
    weights = np.zeros(len(shingles))
    weights[first_idx] = np.frexp(counts)[1]
    distinct_idx = np.flatnonzero(weights)
    return text_idx[distinct_idx], shingles[distinct_idx], weights[distinct_idx]


def split_into_regions(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split weights into unit regions and return each one's set id, hash and covered fraction."""
    element, unit = ragged_indices(np.ceil(weights).astype(np.int64))
    return (
        set_ids[element],
        mix_hash(elements[element], unit),
        np.minimum(weights[element] - unit, 1),
    )


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of length `size` per set. Sets must be non-empty and numbered from 0."""
    set_ids, hashes, coverage = split_into_regions(set_ids, elements, weights)
    total_weights = np.bincount(set_ids, coverage)
    ranks_per_iteration = np.ceil(size * (math.log(size) + 1) / total_weights).astype(
        np.int64
    )
    min_ranks = np.full((len(total_weights), size), _NO_HIT, np.uint64)
    iteration = 0
    while len(set_ids):
        region, rank = ragged_indices(ranks_per_iteration[set_ids])
        rank += iteration * ranks_per_iteration[set_ids[region]]
        squares = mix_hash(hashes[region], rank)
        square_idx, dart_idx = ragged_indices(
            np.searchsorted(_POISSON_CDF, squares / 2.0**64)
        )
        darts = mix_hash(squares[square_idx], dart_idx)
        region = region[square_idx]
        ranks = rank[square_idx].astype(np.uint64) << _RANK_FRACTION_BITS
        ranks |= darts >> (64 - _RANK_FRACTION_BITS)
        draws = mix_hash(darts)
        ranks[draws / 2.0**64 > coverage[region]] = _NO_HIT
        coordinate = ((draws & 0xFFFFFFFF) * size >> 32).astype(np.int64)
        np.minimum.at(min_ranks.reshape(-1), set_ids[region] * size + coordinate, ranks)

        is_incomplete = (min_ranks == _NO_HIT).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        hashes = hashes[is_incomplete]
        coverage = coverage[is_incomplete]
        iteration += 1
    return min_ranks
