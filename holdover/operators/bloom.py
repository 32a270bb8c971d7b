"""A distributed Bloom filter, stored as a table so that it scales without being collected to one machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one block of eight 64-bit
words and to one bit in each word. At 16 bits per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 16) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block. ``blocks`` holds the total number of blocks."""
    num_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    num_blocks = F.lit(max(1, math.ceil(num_keys * bits_per_key / _BLOCK_BITS))).cast(
        "bigint"
    )
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        df.groupBy(_block(key, num_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag named ``output_col``. False positives are rare, and there are no false negatives."""
    size_row = bloom_filter_df.select("blocks").first()
    block = _block(key, F.lit(size_row.blocks if size_row else 1))
    all_bits_set = reduce(
        and_,
        [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()],
    )
    joined_df = df.withColumn("block", block).join(bloom_filter_df, "block", "left")
    return joined_df.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _block(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word. Each bit position takes six bits, so one hash covers all words."""
    digest = F.xxhash64(F.xxhash64(key))
    one = F.lit(1).cast("bigint")
    positions = [F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))]
    return {
        word: F.call_function("shiftleft", one, position)
        for word, position in zip(_WORDS, positions)
    }
