"""Shard placement by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size. The shards take
turns: each claims the first slot of its order that is still free, until the table is full. A row's
key hashes to a slot, and the slot names the shard. Shares are even to within one slot, and adding
or removing a shard moves few keys beyond those that must move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.corpus import free_name, scan

TABLE_SIZE = 65537
SHARDS = tuple(f"shard-{i:05d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot.

    Raises ``ValueError`` unless ``size`` is a prime of at least the number of shards and the shard
    names are distinct and not empty as a list.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        offset = int.from_bytes(digest[:8], "big") % size
        skip = int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1
        steps.append([offset, skip])
    table, filled = [-1] * size, 0
    while filled < size:
        for shard, step in enumerate(steps):
            while table[step[0]] >= 0:
                step[0] = (step[0] + step[1]) % size
            table[step[0]] = shard
            filled += 1
            if filled == size:
                break
    return table


def place(df: DataFrame, keys: Sequence[str | Column], shards: Sequence[str] = SHARDS,
          size: int = TABLE_SIZE, column: str = "shard") -> DataFrame:
    """Add ``column``, the name of the shard that each row belongs to.

    The broadcast table has ``size`` rows, whatever the data. Rows with equal keys share a shard;
    null keys hash like any other value, so they share one too. Repeated rows stay. An empty input
    gives an empty result. A column that is already called ``column`` makes the new one take a
    trailing underscore.
    """
    spark = df.sparkSession
    slot, column = free_name(df, "slot"), free_name(df, column)
    table = spark.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))],
        f"`{slot}` long, `{column}` string")
    hashed = df.withColumn(slot, F.pmod(F.xxhash64(*keys), F.lit(size)))
    placed = hashed.join(F.broadcast(table), slot, "inner")
    return placed.select(*[f"`{c}`" for c in df.columns], f"`{column}`")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard that holds it.

    The key is the document id, not the source: a source with a third of all documents is spread
    over all shards.
    """
    return place(scan(spark, data_dir, "documents"), ["doc_id"])
