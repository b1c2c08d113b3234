"""MinHash signatures of many sets at once, with numpy inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes that one block of signatures holds, longer sets aside.
BLOCK = 1 << 17
_ODD = np.random.default_rng(20).integers(0, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)


def minima(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """``count`` minima of each set ``hashes[start:end]`` (unsigned 32-bit
    hashes, sets in ascending order, none empty), one row a set."""
    out = np.empty((len(starts), count), np.uint32)
    # Blocks of whole sets that stay in the processor's cache for all passes.
    cuts = np.unique(starts // BLOCK, return_index=True)[1].tolist()
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        part = np.append(hashes[starts[a] : ends[b - 1]], np.uint32(0))  # so that the last end is a place too
        bounds = np.stack([starts[a:b], ends[a:b]], axis=1).ravel() - starts[a]
        folded, permuted = np.empty_like(part), np.empty_like(part)
        # Multiplying by an odd number permutes the 32-bit numbers; folding the
        # high bits down first makes the permutations differ in order.
        for shift in range(min(count, 15)):
            np.right_shift(part, np.uint32(shift + 1), out=folded)
            np.bitwise_xor(folded, part, out=folded)
            for k in range(shift, count, 15):
                np.multiply(folded, np.uint32(_ODD[k] & 0xFFFFFFFF), out=permuted)
                out[a:b, k] = np.minimum.reduceat(permuted, bounds)[::2]
    return out


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` minima; left-over minima are
    not used. Sets share a key if they agree in the whole band."""
    bands = found.shape[1] // rows
    parts = found[:, : bands * rows].reshape(len(found), bands, rows).astype(np.uint64)
    keys = (parts * _ODD[:rows]).sum(axis=2, dtype=np.uint64) + _ODD[100 : 100 + bands]
    keys = (keys ^ (keys >> np.uint64(31))) * _ODD[99]
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def low_bits(found: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, 32 to a 64-bit number."""
    bits = (found & np.uint32(3)).astype(np.uint64).reshape(len(found), -1, 32)
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def lowest_bits(found: np.ndarray) -> np.ndarray:
    """The lowest bit of each of the first 64 minima, as one 64-bit number."""
    bits = (found[:, :64] & np.uint32(1)).astype(np.uint64)
    return (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def low_bits_estimate(x: Column, y: Column) -> Column:
    """Similarity of two sets by their ``low_bits``: the share of minima with
    equal bits, less the quarter of unequal ones that agree by chance."""
    unequal = F.zip_with(x, y, lambda a, b: a.bitwiseXOR(b))
    # A pair of bits differs if either does: fold it into its low bit and count.
    either = lambda a: F.bit_count(a.bitwiseOR(F.shiftrightunsigned(a, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    differ = F.aggregate(F.transform(unequal, either), F.lit(0), lambda total, n: total + n)
    return 1 - differ / (32 * F.size(x)) / 0.75


def screen_pairs(pairs: DataFrame, bits: DataFrame, least: float) -> DataFrame:
    """The distinct pairs ``a``, ``b`` whose estimated similarity is at least
    ``least``; ``bits`` has each ``item`` with its ``bits``."""
    near = pairs.join(bits.toDF("a", "_x"), "a").join(bits.toDF("b", "_y"), "b")
    return near.where(low_bits_estimate(F.col("_x"), F.col("_y")) >= least).select("a", "b").distinct()


def near_by_bits(bits: np.ndarray, own: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """For each row of ``bits`` whether any row with another group, in blocks
    of the same number in ``own``, has an estimated similarity of ``least``.
    ``own`` is sorted; ``other`` holds the groups."""
    found = np.zeros(len(bits), bool)
    starts = np.flatnonzero(np.diff(own, prepend=own[:1] - 1))
    ends = np.append(starts[1:], len(own))
    most = 32 * bits.shape[1] * 0.75 * (1 - least)
    half = np.uint64(0x5555555555555555)

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        unequal = bits[i] ^ bits[j]
        differ = np.bitwise_count((unequal | unequal >> np.uint64(1)) & half).sum(axis=-1, dtype=np.int64)
        return (differ <= most) & (other[i] != other[j])

    left = np.repeat(ends, ends - starts)
    for distance in range(1, int((ends - starts).max(initial=1))):
        i = np.flatnonzero(np.arange(len(own)) + distance < left)
        close = i[near(i, i + distance)]
        found[close] = found[close + distance] = True
    return found
