"""A blocked Bloom filter over 64-bit hashes: built by Spark, looked up a batch at a time.

The filter is a row of blocks of 256 bits. A key sets a few bits of one block,
so a lookup touches one cache line. Its size follows the number of keys up to a
fixed limit; beyond it more strangers pass, and no key is ever missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that a key sets in its block; each takes 8 bits of the hash.
PICKS = 5
BITS_PER_KEY = 12
#: Bits of the hash left to choose the block.
_BLOCK_BITS = 64 - 8 * PICKS


@dataclass
class BlockedBloom:
    words: np.ndarray  # four 64-bit words per block

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be among the keys; true for every key."""
        h = hashes.astype(np.int64, copy=False).view(np.uint64)
        block = (h >> np.uint64(64 - _BLOCK_BITS)) & np.uint64(len(self.words) // 4 - 1)
        found = np.ones(len(h), dtype=bool)
        for i in range(PICKS):
            bit = (h >> np.uint64(8 * i)) & np.uint64(255)
            word = self.words[(block * np.uint64(4) + (bit >> np.uint64(6))).astype(np.int64)]
            found &= (word >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return found


def build_bloom(keys: DataFrame, hash_col: Column, n_keys: int, max_bytes: int = 16 << 20) -> BlockedBloom:
    """The filter of ``hash_col`` over ``keys``. Tasks set the bits; at most ``max_bytes`` reach the driver."""
    limit = min(1 << _BLOCK_BITS, max_bytes // 32)
    blocks = 1
    while 2 * blocks <= limit and blocks * 256 < n_keys * BITS_PER_KEY:
        blocks *= 2
    h = F.col("h")
    block = F.shiftrightunsigned(h, 64 - _BLOCK_BITS).bitwiseAND(F.lit(blocks - 1))
    bits = F.explode(F.array(*[F.shiftrightunsigned(h, 8 * i).bitwiseAND(F.lit(255)) for i in range(PICKS)]))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    set_bits = (
        keys.select(hash_col.alias("h"))
        .select(block.alias("block"), bits.alias("bit"))
        .groupBy((F.col("block") * 4 + F.shiftright("bit", 6)).alias("word"))
        .agg(F.bit_or(one).alias("bits"))
        .toArrow()
    )
    words = np.zeros(blocks * 4, np.uint64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return BlockedBloom(words)
