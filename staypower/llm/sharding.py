"""Size-balanced sharding with assignments that remain stable as the corpus changes.

Each record is hashed to one of a fixed number of virtual slots, and a small versioned map assigns slots to
shards. Rebalancing updates the map, so only records in reassigned slots change shards.

Records are hashed by text, which co-locates duplicates in one shard. A hot slot that exceeds the target shard
size on its own is marked as *spread*: its records are redistributed across all slots by doc_id instead.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from staypower.llm.columns import typed_literal, text_bytes
from staypower.session import materialize, get_shuffle_partitions
from staypower.sources.files import glob_paths

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16
# Assigned slots move only when a shard deviates from the target size by more than this fraction.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, along with the hot slots that are redistributed by doc_id."""

    version: int
    shard_of: list[int]
    spread: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> Self | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        if not glob_paths(spark, f"{map_dir}/version=*/part-*"):
            return None
        maps_df = spark.read.parquet(map_dir)
        selected_df = (
            maps_df.orderBy(desc("version"))
            if version is None
            else maps_df.where(maps_df.version == version)
        )
        row = selected_df.first()
        return cls(**row.asDict()) if row else None

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to `map_dir`. Existing versions are never overwritten."""
        row = typed_literal(
            [asdict(self)], "array<struct<shard_of: array<int>, spread: array<int>>>"
        )
        spark.range(1, numPartitions=1).select(inline(row)).write.parquet(
            f"{map_dir}/version={self.version}"
        )


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add `size` (in bytes) and `text_hash` columns, replacing any existing columns with those names."""
    size = octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "text_hash": xxhash64(text_bytes())})


def rebalance(
    records: DataFrame, map_dir: str, num_shards: int, num_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Rebalance the slot map in `map_dir` across `num_shards` shards, saving a new version if it changes.

    `num_slots` only applies to the first version. It should be 100 times the maximum expected shard count.
    """
    spark = records.sparkSession
    current_map = SlotMap.load(spark, map_dir) or SlotMap(0, [-1] * num_slots, [])
    num_slots = len(current_map.shard_of)
    if not 0 < num_shards <= num_slots:
        raise ValueError(
            f"The number of shards must be between 1 and the {num_slots} virtual slots"
        )

    slot_sizes = _collect_slot_stats(records, num_slots, current_map.spread)[0]
    target_size = sum(slot_sizes) / num_shards
    hot_slots = sorted(
        {
            *current_map.spread,
            *(slot for slot, size in enumerate(slot_sizes) if size > target_size),
        }
    )
    if hot_slots != current_map.spread:
        slot_sizes = _collect_slot_stats(records, num_slots, hot_slots)[0]

    slot_to_shard = reassign_slots(current_map.shard_of, slot_sizes, num_shards)
    if (slot_to_shard, hot_slots) == (current_map.shard_of, current_map.spread):
        return current_map
    new_map = SlotMap(current_map.version + 1, slot_to_shard, hot_slots)
    new_map.save(spark, map_dir)
    return new_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace `virtual_slot`, `shard` and `position`, a contiguous zero-based index within the shard.

    Rows in a shard are ordered by slot, then by doc_id with nulls first, so duplicate rows are adjacent.
    Sorting is per slot, and each task receives a contiguous range of slots of roughly equal total size.
    """
    num_slots = len(slot_map.shard_of)
    num_tasks = get_shuffle_partitions(records.sparkSession)
    slot_sizes, row_counts = _collect_slot_stats(records, num_slots, slot_map.spread)
    bytes_per_task = sum(slot_sizes) // num_tasks + 1
    slot_to_task = [0] * num_slots
    slot_offsets = [0] * num_slots
    shard_row_counts = {}
    byte_offset = 0
    for shard, slot in sorted(zip(slot_map.shard_of, range(num_slots), strict=True)):
        slot_to_task[slot], slot_offsets[slot] = (
            byte_offset // bytes_per_task,
            shard_row_counts.get(shard, 0),
        )
        byte_offset, shard_row_counts[shard] = (
            byte_offset + slot_sizes[slot],
            slot_offsets[slot] + row_counts[slot],
        )

    slot = col("virtual_slot")
    slot_row_number = row_number().over(
        Window.partitionBy("task", slot).orderBy("record.doc_id", "record.text_hash")
    )
    partitioned_df = (
        records.drop("virtual_slot", "shard", "position")
        .select(
            struct("*").alias("record"),
            _virtual_slot(num_slots, slot_map.spread).alias("virtual_slot"),
        )
        .withColumn("task", typed_literal(slot_to_task, "array<int>")[slot])
        .repartitionById(num_tasks, "task")
    )
    return partitioned_df.select(
        "record.*",
        slot,
        typed_literal(slot_map.shard_of, "array<int>")[slot].alias("shard"),
        (typed_literal(slot_offsets, "array<long>")[slot] + slot_row_number - 1).alias(
            "position"
        ),
    )


def write_shards(docs: DataFrame, path: str, map_dir: str, num_shards: int) -> SlotMap:
    """Rebalance the slot map and write the documents to a new Parquet table partitioned by shard."""
    records = with_size_and_hash(docs)
    slot_map = rebalance(
        materialize(records.select("doc_id", "size", "text_hash")), map_dir, num_shards
    )
    assign_shards(records, slot_map).sortWithinPartitions(
        "shard", "position"
    ).write.partitionBy("shard").parquet(path)
    return slot_map


def reassign_slots(
    slot_to_shard: Sequence[int], slot_sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Greedily assign slots to the least-loaded shard.

    Unassigned slots go first, then surplus slots from overloaded shards, each in descending order of size.
    """
    slot_to_shard, loads = list(slot_to_shard), dict.fromkeys(range(num_shards), 0)
    target_size = sum(slot_sizes) / num_shards
    for shard, size in zip(slot_to_shard, slot_sizes, strict=True):
        if shard in loads:
            loads[shard] += size
    is_skewed = any(
        abs(load - target_size) > TOLERANCE * target_size for load in loads.values()
    )

    for slot in sorted(
        range(len(slot_sizes)),
        key=lambda slot: (slot_to_shard[slot] in loads, -slot_sizes[slot]),
    ):
        source_shard = slot_to_shard[slot]
        size = slot_sizes[slot]
        # Assign empty slots round-robin so that future records are also distributed evenly.
        dest_shard = min(loads, key=loads.get) if size else slot % num_shards
        if source_shard in loads:
            if not (
                is_skewed
                and 0
                < size
                <= min(
                    loads[source_shard] - target_size, target_size - loads[dest_shard]
                )
            ):
                continue
            loads[source_shard] -= size
        slot_to_shard[slot] = dest_shard
        loads[dest_shard] += size
    return slot_to_shard


def _virtual_slot(num_slots: int, hot_slots: Sequence[int]) -> Column:
    base_slot = pmod("text_hash", lit(num_slots))
    return (
        when(base_slot.isin(hot_slots), pmod(xxhash64("doc_id"), lit(num_slots)))
        .otherwise(base_slot)
        .cast("int")
    )


def _collect_slot_stats(
    records: DataFrame, num_slots: int, hot_slots: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the size in bytes and the row count of each virtual slot."""
    slot_sizes = [0] * num_slots
    row_counts = [0] * num_slots
    for slot, size, count in (
        records.groupBy(_virtual_slot(num_slots, hot_slots))
        .agg(F.sum("size"), F.count("*"))
        .collect()
    ):
        slot_sizes[slot], row_counts[slot] = size, count
    return slot_sizes, row_counts
