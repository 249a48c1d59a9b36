"""Distinct counting with Bloom filters: a membership test decides who is new.

Work is split by group and by a hash shard of the value, so one busy group
(an hour with many users) is spread over several tasks, and each task holds
one filter at a time. A first, cheap pass estimates the distinct values per
group with HyperLogLog; the estimate sizes each group's shards and filters so
that the false-positive rate, and with it the shortfall of the count, stays
near the requested rate however many values a group has.

A value counts when the filter has not seen it. The test can wrongly say
"seen" but never wrongly "new", so the count never exceeds the exact one, and
a repeated value never counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package

# A 16-byte key for hashing text values; integer values hash without one.
_HASH_KEY = "eventlens-bloom!"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bloom_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes per value for double hashing."""
    h1 = pd.util.hash_array(values, hash_key=_HASH_KEY)
    h2 = pd.util.hash_array(h1 ^ _MIX) | np.uint64(1)
    return h1, h2


class _Filter:
    def __init__(self, bits: int, hashes: int):
        self.bits = np.zeros(bits, dtype=np.bool_)
        self.hashes = np.arange(hashes, dtype=np.uint64)
        self.count = 0

    def add_new(self, values: np.ndarray) -> None:
        if len(values) == 0:
            return
        h1, h2 = _bloom_hashes(pd.unique(values))
        positions = (h1[:, None] + self.hashes[None, :] * h2[:, None]) % np.uint64(len(self.bits))
        seen = self.bits[positions].all(axis=1)
        fresh = positions[~seen]
        self.count += int((~seen).sum())
        self.bits[fresh.ravel()] = True


class GrowingFilter:
    """A Bloom filter for a number of values not known beforehand.

    It begins small. When it has taken what it was made for, a larger and
    stricter one is added, and a value counts as seen if any of them has it. All
    of them together wrongly say "seen" in at most ``2 * RATE`` of cases.
    """

    FIRST, GROWTH, RATE = 4096, 4, 0.001

    def __init__(self, count: int = 0, bits: bytes = b""):
        self.count, self.parts, at = count, [], 0
        while at < len(bits):
            size = self._size(len(self.parts))
            self.parts.append(np.frombuffer(bits, np.uint8, size, at).copy())
            at += size

    def _hashes(self, part: int) -> int:
        return math.ceil(math.log2(2 ** part / self.RATE))

    def _size(self, part: int) -> int:
        """Bytes of a part: each of its hashes needs 1 / ln 2 bits for every value."""
        return math.ceil(self.FIRST * self.GROWTH ** part * self._hashes(part) / math.log(2) / 8)

    def _places(self, part: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        steps = np.arange(self._hashes(part), dtype=np.uint64)
        return (h1[:, None] + steps * h2[:, None]) % np.uint64(8 * self._size(part))

    def add_new(self, values: np.ndarray) -> None:
        """Take values in; ``count`` grows by those not seen before."""
        h1, h2 = _bloom_hashes(pd.unique(values))
        for part, bits in enumerate(self.parts):
            places = self._places(part, h1, h2)
            new = ~(bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool).all(axis=1)
            h1, h2 = h1[new], h2[new]
        while len(h1):
            room = sum(self.FIRST * self.GROWTH ** part for part in range(len(self.parts))) - self.count
            if room <= 0:
                self.parts.append(np.zeros(self._size(len(self.parts)), np.uint8))
                continue
            places = self._places(len(self.parts) - 1, h1[:room], h2[:room])
            np.bitwise_or.at(self.parts[-1], places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
            self.count += len(places)
            h1, h2 = h1[room:], h2[room:]

    def to_bytes(self) -> bytes:
        return b"".join(part.tobytes() for part in self.parts)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by (group, shard, value), so a recomputed task inserts
    in the same order and counts the same; one filter is live at a time."""
    current_key, current = None, None
    out_rows: list[tuple[int, int, int]] = []
    for pdf in batches:
        if pdf.empty:
            continue
        groups, shards = pdf["_group"].to_numpy(), pdf["_shard"].to_numpy()
        change = np.flatnonzero((groups[1:] != groups[:-1]) | (shards[1:] != shards[:-1])) + 1
        starts = [0, *change.tolist(), len(pdf)]
        for a, b in zip(starts[:-1], starts[1:]):
            key = (int(groups[a]), int(shards[a]))
            if key != current_key:
                if current is not None:
                    out_rows.append((*current_key, current.count))
                row = pdf.iloc[a]
                current_key, current = key, _Filter(int(row["_bits"]), int(row["_hashes"]))
            current.add_new(pdf["_value"].to_numpy()[a:b])
        if out_rows:
            yield pd.DataFrame(out_rows, columns=["_group", "_shard", "_count"])
            out_rows = []
    if current is not None:
        yield pd.DataFrame([(*current_key, current.count)], columns=["_group", "_shard", "_count"])


def bloom_distinct_count(df: DataFrame, group_col: str, value_col: str,
                         false_positive_rate: float = 0.001,
                         values_per_shard: int = 1_000_000) -> DataFrame:
    """Distinct ``value_col`` per ``group_col`` as counted through Bloom filters.

    Returns ``group_col`` and ``distinct_estimate`` (long). Null values are not
    counted. The group column must be a timestamp or an integer.
    """
    ship_package(df.sparkSession)
    group_type = dict(df.dtypes)[group_col]
    is_time = group_type.startswith("timestamp")
    group_id = F.unix_micros(group_col) if is_time else F.col(group_col).cast("long")
    rows = df.where(F.col(value_col).isNotNull()).select(
        group_id.alias("_group"), F.col(value_col).alias("_value"))
    sizes = rows.groupBy("_group").agg(F.approx_count_distinct("_value", 0.05).alias("_n"))
    ln2 = math.log(2)
    shards = F.greatest(F.lit(1), F.ceil(F.col("_n") * 1.2 / values_per_shard)).cast("int")
    per_shard = F.col("_n") * 1.2 / shards + 16
    bits = F.ceil(-per_shard * math.log(false_positive_rate) / (ln2 * ln2)).cast("long")
    hashes = max(1, round(-math.log(false_positive_rate) / ln2))
    plan = sizes.select("_group", shards.alias("_shards"), bits.alias("_bits"))
    routed = (rows.join(plan, "_group")
              .withColumn("_shard", F.pmod(F.xxhash64("_value"), F.col("_shards")).cast("int"))
              .withColumn("_hashes", F.lit(hashes))
              .select("_group", "_shard", "_bits", "_hashes", "_value")
              .repartition("_group", "_shard")
              .sortWithinPartitions("_group", "_shard", "_value"))
    counted = routed.mapInPandas(_fold, "_group long, _shard int, _count long")
    total = counted.groupBy("_group").agg(F.sum("_count").alias("distinct_estimate"))
    group_out = F.timestamp_micros("_group") if is_time else F.col("_group")
    return total.select(group_out.alias(group_col), "distinct_estimate")
