"""A membership filter for skipping rows before a shuffle.

The filter is a bit table with about 16 bits for each key, and 32 MB at most.
Executors put its bits together in blocks, so the driver only passes on a few
binary values.  The filter never misses a member; where keys outgrow the
largest table it lets more other rows through, which costs time but changes no
result: callers join or count again behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .sharing import share
from .words import mix

LEAST_BITS, MOST_BITS, BITS_PER_KEY = 1 << 20, 1 << 28, 16
BLOCK_SLOTS = 1 << 14  # 64-bit slots of one binary block


def positions(keys: np.ndarray, bits: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64)) & np.uint64(bits - 1)


class IdFilter:
    """Tells which 64-bit keys may be members."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = positions(keys, 64 * len(self.table))
        return (self.table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def build_filter(keys: DataFrame):
    """A broadcast :class:`IdFilter` of the one bigint column of ``keys`` (nulls are left out)."""
    name = keys.columns[0]
    keys = stored(keys.where(F.col(name).isNotNull()), "filter-keys")
    bits = LEAST_BITS
    while bits < min(MOST_BITS, BITS_PER_KEY * keys.count()):
        bits *= 2

    def to_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(positions(batch[name].to_numpy(), bits))
            slot, first = np.unique(at >> np.uint64(6), return_index=True)
            if len(slot):
                found = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                yield pd.DataFrame({"block": slot.astype(np.int64) // BLOCK_SLOTS, "slot": slot.astype(np.int64) % BLOCK_SLOTS, "bits": found.view(np.int64)})

    def to_block(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(BLOCK_SLOTS, np.int64)
        np.bitwise_or.at(table, rows["slot"].to_numpy(), rows["bits"].to_numpy())
        return pd.DataFrame({"block": rows["block"].iloc[:1], "table": [table.tobytes()]})

    blocks = (keys.mapInPandas(to_bits, "block long, slot long, bits long").groupBy("block", "slot").agg(F.bit_or("bits").alias("bits"))
              .groupBy("block").applyInPandas(to_block, "block long, table binary").collect())
    table = np.zeros(bits // 64, np.uint64)
    for row in blocks:
        table[row.block * BLOCK_SLOTS:(row.block + 1) * BLOCK_SLOTS] = np.frombuffer(row.table, np.uint64)
    return share(keys, IdFilter(table))
