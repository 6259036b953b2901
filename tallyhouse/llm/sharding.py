"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed into one of thousands of slots, and a persisted map assigns each slot to a
shard. The hash never changes. When the corpus or the shard count does, a new version of the map
reassigns a few slots, and only the records in those slots change shard.

Records are hashed by text, so duplicates share a shard. A duplicate group too large for one shard
is split, in id order, into the fewest chunks that fit, and each chunk gets its own slot.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.hot_keys import with_group_row_number
from tallyhouse.llm.sieve import temp_column_name
from tallyhouse.llm.versions import VersionStore
from tallyhouse.scale.sizing import lookup
from tallyhouse.sources.storage import PLAIN_LOCAL_FILES, Location, materialize

N_SLOTS = 4096
# Rebalancing stops once the largest and smallest shard differ by at most this fraction of the mean.
TOLERANCE = 0.005
FILE_BYTES = 64 * 1024 * 1024
# Caps the number of shuffle partitions (one task per file). Past this limit, files grow instead.
MAX_FILES = 100_000
UNASSIGNED = -1


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for the separator."""
    return (octet_length(corpus.text_or_empty()).cast("long") + 1).alias("size")


def _virtual_slot(
    text_hash: Column, copy_index: Column, n_slots: int, spread_groups: list[dict]
) -> Column:
    def get_chunk_slot(group: dict) -> Column:
        chunk_index = floor(copy_index / group["rows_per_piece"]).cast("int")
        return when(
            text_hash == group["text_hash"], get(lit(group["slots"]), chunk_index)
        )

    return coalesce(
        *map(get_chunk_slot, spread_groups), pmod(text_hash, lit(n_slots))
    ).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    ``spread_groups`` lists the duplicate groups too large for one shard. Each entry holds the
    group's ``text_hash``, its chunk size ``rows_per_piece`` and the ``slots`` of its chunks.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    spread_groups: list[dict]

    def slot_of(self, text_hash: Column, copy_index: Column) -> Column:
        return _virtual_slot(
            text_hash, copy_index, len(self.shard_of_slot), self.spread_groups
        )

    def shard_of(self, slot: Column) -> Column:
        return get(from_json(lit(str(self.shard_of_slot)), "array<int>"), slot)

    @property
    def shard_bytes(self) -> np.ndarray:
        return np.bincount(self.shard_of_slot, self.slot_bytes, self.n_shards)


def rebalance_slots(
    shard_of_slot: list[int], slot_bytes: np.ndarray, n_shards: int
) -> list[int]:
    """Greedily reassign slots to balance shard sizes with little data movement.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move from above-average
    shards to the least-loaded one for as long as that narrows the gap between source and target.
    """
    assignments = np.array(shard_of_slot)
    is_assigned = (assignments != UNASSIGNED) & (assignments < n_shards)
    # Give empty slots a small weight so that they are distributed evenly too.
    weights = slot_bytes + 1 / len(slot_bytes)
    loads = np.bincount(
        assignments[is_assigned], weights[is_assigned], n_shards
    ).astype(float)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += weights[slot]

    mean_load = loads.mean()
    while np.ptp(loads) > TOLERANCE * mean_load:
        target = loads.argmin()
        ideal_transfer = np.minimum(
            loads[assignments] - mean_load, mean_load - loads[target]
        )
        is_candidate = (
            (ideal_transfer > 0)
            & (slot_bytes > 0)
            & (weights + 1 < loads[assignments] - loads[target])
        )
        if not is_candidate.any():
            break
        slot = np.where(
            is_candidate, weights * (2 * ideal_transfer - weights), -np.inf
        ).argmax()
        loads[assignments[slot]] -= weights[slot]
        loads[target] += weights[slot]
        assignments[slot] = target
    return assignments.tolist()


class Sharder:
    """Writes shards using a versioned slot map stored in a shared folder.

    ``n_slots`` applies to the first version; later versions inherit it.
    """

    def __init__(self, spark: SparkSession, folder: object, n_slots: int = N_SLOTS):
        self._spark = spark
        self._versions = VersionStore(Location(spark, folder))
        self._n_slots = n_slots

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load a slot map version, by default the latest. In version 0 all slots are unassigned."""
        version = self._versions.latest() if version is None else version
        if version == 0:
            return SlotMap(0, 0, [UNASSIGNED] * self._n_slots, [0] * self._n_slots, [])
        return SlotMap(**self._versions.read(version))

    def rebalance(self, docs: DataFrame, n_shards: int) -> SlotMap:
        """Rebalance the slots by their sizes in ``docs`` and save the next slot map version."""
        return self._rebalance(docs, n_shards)[0]

    def write(self, docs: DataFrame, n_shards: int, target: object) -> DataFrame:
        """Rebalance, write the rows to ``<target>/shard=<n>/`` and return the written table.

        Adds ``virtual_slot``, ``shard`` and ``position``, replacing any input columns with those
        names. Positions are contiguous from 0 within each shard, in a pseudo-random order that
        depends only on ids and texts. Every row is written, including duplicates and rows with a
        null id or text, and a text is never split, however long. Empty input produces no data
        files. Each file of a shard is written by its own task.
        """
        slot_map, sizes = self._rebalance(docs, n_shards)
        files_needed = int(slot_map.shard_bytes.max()) // FILE_BYTES + 1
        files_per_shard = min(files_needed, MAX_FILES // n_shards) or 1
        file_id_col = temp_column_name()
        offset_col = temp_column_name()
        copy_index_col = temp_column_name()

        def assign_partitions(
            rows: DataFrame, text_hash: Column, copy_index: Column
        ) -> DataFrame:
            file_index = shiftright(
                _shard_sort_key(text_hash, copy_index) * files_per_shard, 32
            )
            return (
                rows.withColumn("virtual_slot", slot_map.slot_of(text_hash, copy_index))
                .withColumn("shard", slot_map.shard_of(col("virtual_slot")))
                .withColumn(
                    file_id_col,
                    (col("shard") * files_per_shard + file_index).cast("int"),
                )
            )

        file_counts = (
            assign_partitions(sizes, sizes.text_hash, sizes.copy_no)
            .groupBy("shard", file_id_col)
            .count()
        )
        running_count = F.sum("count").over(
            Window.partitionBy("shard").orderBy(file_id_col)
        )
        offsets = file_counts.select(
            file_id_col, (running_count - col("count")).alias(offset_col)
        )
        row_keys = corpus.text_hash(), col(copy_index_col)
        file_window = Window.partitionBy("shard", file_id_col).orderBy(
            _shard_sort_key(*row_keys), corpus.doc_id(), *row_keys
        )
        sharded = (
            assign_partitions(
                _number_oversized_group_rows(
                    docs, copy_index_col, corpus.text_hash(), slot_map.spread_groups
                ),
                *row_keys,
            )
            .repartitionById(n_shards * files_per_shard, file_id_col)
            .join(lookup(offsets), file_id_col)
            .withColumn(
                "position", col(offset_col) + row_number().over(file_window) - 1
            )
            .drop(file_id_col, offset_col, copy_index_col)
        )
        folder = Location(self._spark, target)
        sharded.write.options(**PLAIN_LOCAL_FILES).partitionBy("shard").parquet(
            folder.path
        )
        return self._spark.read.schema(sharded.schema).parquet(folder.literal)

    def _rebalance(self, docs: DataFrame, n_shards: int) -> tuple[SlotMap, DataFrame]:
        """Save and return the next map, with per-row ``doc_id``, ``text_hash``, ``size`` and ``copy_no``."""
        current_map = self.slot_map()
        n_slots = len(current_map.shard_of_slot)
        if not 0 < n_shards <= n_slots:
            raise ValueError(f"The number of shards must be between 1 and {n_slots}")
        sizes = materialize(
            docs.select(corpus.doc_id(), corpus.text_hash(), record_size())
        )
        spread_groups = _find_oversized_groups(sizes, n_shards, n_slots)
        sizes = _number_oversized_group_rows(
            sizes, "copy_no", col("text_hash"), spread_groups
        )

        slot_bytes = np.zeros(n_slots, np.int64)
        slot = _virtual_slot(sizes.text_hash, sizes.copy_no, n_slots, spread_groups)
        for slot_id, size in sizes.groupBy(slot).sum("size").collect():
            slot_bytes[slot_id] = size
        assignments = rebalance_slots(current_map.shard_of_slot, slot_bytes, n_shards)
        new_map = SlotMap(
            current_map.version + 1,
            n_shards,
            assignments,
            slot_bytes.tolist(),
            spread_groups,
        )
        self._versions.write(new_map.version, asdict(new_map))
        return new_map, sizes


def _find_oversized_groups(sizes: DataFrame, n_shards: int, n_slots: int) -> list[dict]:
    """Find duplicate groups larger than the mean shard size and assign slots to their chunks.

    There are always fewer such groups than shards. Every chunk but a group's last fills a shard.
    Slots are probed linearly from the text's hash slot, skipping those that hold other chunks.
    """
    mean_shard_bytes = (sizes.agg(F.sum("size")).first()[0] or 0) / n_shards
    groups = sizes.groupBy("text_hash", "size").count()
    oversized = groups.where(
        (col("count") > 1) & (col("count") * col("size") > mean_shard_bytes)
    )
    spread_groups = []
    chunks_per_slot = np.zeros(n_slots, int)
    for text_hash, size, n_rows in sorted(oversized.collect()):
        rows_per_chunk = max(mean_shard_bytes / size, 1.0)
        probe_order = np.roll(np.arange(n_slots), -(text_hash % n_slots))
        slots_by_occupancy = probe_order[
            np.argsort(chunks_per_slot[probe_order], kind="stable")
        ]
        slots = slots_by_occupancy[: int((n_rows - 1) / rows_per_chunk) + 1].tolist()
        chunks_per_slot[slots] += 1
        spread_groups.append(
            {"text_hash": text_hash, "rows_per_piece": rows_per_chunk, "slots": slots}
        )
    return spread_groups


def _number_oversized_group_rows(
    rows: DataFrame, name: str, text_hash: Column, spread_groups: list[dict]
) -> DataFrame:
    """Add a row number within each oversized group. Other rows get 0 and are not shuffled."""
    zero = lit(0).cast("long")
    if not spread_groups:
        return rows.withColumn(name, zero)
    is_oversized = text_hash.isin([group["text_hash"] for group in spread_groups])
    numbered = with_group_row_number(
        rows.where(is_oversized), name, text_hash, corpus.doc_id()
    )
    return rows.where(~is_oversized).withColumn(name, zero).union(numbered)


def _shard_sort_key(text_hash: Column, copy_index: Column) -> Column:
    """Return a 32-bit hash used to sort a shard's rows and range-partition them into files."""
    return shiftrightunsigned(xxhash64(text_hash, corpus.doc_id(), copy_index), 32)
