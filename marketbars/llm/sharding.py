"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table. In round-robin order,
each shard claims the next free slot in its permutation (Eisenbud et al., "Maglev", 2016). Slot
counts differ by at most one between shards, and adding or removing a shard remaps few of the other
shards' slots. The table is broadcast, so assigning a document takes one hash and one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.frames import unique_column_name
from marketbars.sources.folders import escape_glob

# Caps the lookup table, which is built on the driver and broadcast, regardless of corpus size.
MAX_SLOTS = 1 << 22
_DEFAULT_SLOTS = 65537


def build_lookup_table(
    shards: Collection[int], n_slots: int = _DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot. Changing `n_slots` invalidates the assignments."""
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    permutations = {shard: _slot_permutation(shard, n_slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), n_slots):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def with_shard(
    documents: DataFrame, shards: Collection[int], n_slots: int = _DEFAULT_SLOTS
) -> DataFrame:
    """Add a `shard` column that assigns each document to one of `shards`, without a shuffle.

    The shard key is `doc_id`, so large sources and groups of duplicates do not cause skew, and rows
    with the same id are co-located. Rows with a null id fall back to `text`, which may also be
    null. Empty input gives an empty result.
    """
    slot_col = unique_column_name(documents, "slot")
    slot_to_shard = pa.array(build_lookup_table(shards, n_slots), pa.int32())
    lookup_table = pa.table(
        {slot_col: pa.array(range(n_slots), pa.int64()), "shard": slot_to_shard}
    )
    with_slot = documents.drop("shard").withColumn(
        slot_col, F.pmod(_key_hash(), F.lit(n_slots))
    )
    return with_slot.join(
        F.broadcast(documents.sparkSession.createDataFrame(lookup_table)), slot_col
    ).drop(slot_col)


def write_shards(
    documents: DataFrame,
    path: str,
    shards: Collection[int],
    n_slots: int = _DEFAULT_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Write `with_shard` output to a new `path` as Parquet partitioned by `shard`, and read it back.

    Rows within each file are in a pseudorandom order determined by `seed`. Shards that are too
    large for one task are split across several.
    """
    sharded = with_shard(documents, shards, n_slots)
    shuffled = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), _key_hash())
    )
    shuffled.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(sharded.schema).parquet(escape_glob(path))


def _key_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"))


def _slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Generate a shard's slot order. Any stride visits every slot because `n_slots` is prime."""
    shard_bytes = str(shard).encode()
    offset = xxhash.xxh64_intdigest(shard_bytes, 0) % n_slots
    stride = xxhash.xxh64_intdigest(shard_bytes, 1) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
