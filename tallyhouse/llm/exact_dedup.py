"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to
a bucket, so each bucket covers a key range. A bucket that would exceed its capacity is split on the
next bit, and the directory doubles when a local depth exceeds the global one (Fagin et al., 1979).

Each bucket is assigned to one owner task, which handles a run of adjacent buckets. The task reads
texts in key order, resolves hash collisions by chaining, and compares bytes to confirm duplicates.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import Batches, map_arrow_batches, split_batches
from tallyhouse.llm.hot_keys import skew_aware_join
from tallyhouse.llm.versions import VersionStore
from tallyhouse.sources.storage import (
    Location,
    materialize,
    create_empty_df,
    create_scratch_folder,
    write_table,
)

KEY_BITS = 63
BUCKET_BYTES = 32 * 1024 * 1024
# Caps the directory size (one byte per slot). At this depth, buckets simply grow past capacity.
MAX_DEPTH = 22
# Caps the number of shuffle partitions. With more buckets than this, a task handles several.
MAX_OWNERS = 100_000
# Up to this many buckets are selected with a pushed-down filter; more use a semi join.
LISTED_BUCKETS = 1_000
# Per-entry overhead in bytes, excluding the text.
ENTRY_BYTES = 100

# Matches any whitespace run except a single space, which is already normalized.
UNTIDY_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

CHAINED = "key long, text binary, since int, keep_id long, group_size long"
STORED = f"{CHAINED}, bucket long, text_sha256 string, size long"


@dataclass(frozen=True)
class BucketDirectory:
    """Maps each key prefix of ``depth`` bits to its bucket's local depth (prefix bits in use).

    A bucket ID is a 1 bit followed by the prefix shared by all keys in the bucket.
    """

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        depths = self.local_depths[keys >> (KEY_BITS - self.depth)].astype(np.int64)
        return (1 << depths) | (keys >> (KEY_BITS - depths))

    def buckets_by_prefix(self, prefix_bits: int) -> np.ndarray:
        """Return the bucket ID for every key prefix. ``prefix_bits`` must be at least ``depth``."""
        return self.buckets_of(np.arange(1 << prefix_bits) << (KEY_BITS - prefix_bits))

    def split(self, prefix_sizes: np.ndarray, capacity: int) -> BucketDirectory:
        """Split buckets until each fits ``capacity`` or covers one prefix of ``prefix_sizes``."""
        buckets = self.buckets_by_prefix(self.depth)
        slot_sizes = prefix_sizes.reshape(len(buckets), -1).sum(axis=1)
        needs_split = np.bincount(buckets, slot_sizes)[buckets] > capacity
        needs_split &= self.local_depths < len(prefix_sizes).bit_length() - 1
        if not needs_split.any():
            return self
        depths = self.local_depths + needs_split
        resized_depths = depths.repeat(2) if depths.max() > self.depth else depths
        return BucketDirectory(resized_depths).split(prefix_sizes, capacity)


@dataclass(slots=True)
class _IndexEntry:
    """A distinct text, the ID of its retained row, and the index version that added that row."""

    key: int
    text: bytes
    since: int
    keep_id: int | None
    group_size: int

    @property
    def seniority(self) -> tuple:
        return self.since, self.keep_id is None, self.keep_id or 0

    def absorb(self, other: _IndexEntry) -> None:
        self.group_size += other.group_size
        if other.seniority < self.seniority:
            self.since, self.keep_id = other.since, other.keep_id


def _merge_chains(batches: Batches) -> Batches:
    """Merge duplicate texts within each batch, and across all batches if they are sorted by key.

    A hash chain carries over to the next batch if its key came last or had a duplicate in this one.
    """
    chains: dict[int, list[_IndexEntry]] = defaultdict(list)
    for batch in filter(len, batches):
        duplicate_keys = set()
        for entry in map(
            _IndexEntry, *(batch[name].to_pylist() for name in _IndexEntry.__slots__)
        ):
            chain = chains[entry.key]
            if existing := next(
                (candidate for candidate in chain if candidate.text == entry.text), None
            ):
                existing.absorb(entry)
                duplicate_keys.add(entry.key)
            else:
                chain.append(entry)
        pending_chains = {key: chains.pop(key) for key in duplicate_keys | {entry.key}}
        yield _chains_to_batch(chains)
        chains = defaultdict(list, pending_chains)
    yield _chains_to_batch(chains)


def _chains_to_batch(chains: dict[int, list[_IndexEntry]]) -> pa.RecordBatch:
    entries = [entry for chain in chains.values() for entry in chain]
    types = (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64())
    columns = {
        name: [getattr(entry, name) for entry in entries]
        for name in _IndexEntry.__slots__
    }
    return pa.RecordBatch.from_pydict(
        columns, pa.schema(zip(_IndexEntry.__slots__, types))
    )


def _merge_into_buckets(
    entries_df: DataFrame, directory: BucketDirectory, buckets: np.ndarray
) -> DataFrame:
    """Repartition entries by bucket and merge duplicates. ``buckets`` must be sorted.

    A map-side combine means a heavily duplicated text is shuffled about once per input partition.
    """
    num_partitions = min(len(buckets), MAX_OWNERS) or 1

    def merge_and_assign_partitions(batches: Batches) -> Batches:
        for batch in split_batches(_merge_chains(batches)):
            bucket_ids = directory.buckets_of(batch["key"].to_numpy())
            partition_ids = (
                np.searchsorted(buckets, bucket_ids) * num_partitions // len(buckets)
            ).astype(np.int32)
            yield batch.append_column("bucket", bucket_ids).append_column(
                "owner", partition_ids
            )

    schema = f"{CHAINED}, bucket long, owner int"
    partitioned_df = map_arrow_batches(
        entries_df, merge_and_assign_partitions, schema
    ).repartitionById(num_partitions, "owner")
    merged_df = map_arrow_batches(
        partitioned_df.sortWithinPartitions("key"), merge_and_assign_partitions, schema
    )
    return merged_df.drop("owner").withColumns(_digest_columns())


def _filter_by_buckets(entries_df: DataFrame, buckets: list[int]) -> DataFrame:
    """Filter entries to ``buckets``, whose length is bounded by the number of directory slots."""
    if len(buckets) <= LISTED_BUCKETS:
        return entries_df.where(col("bucket").isin(buckets))
    buckets_df = entries_df.sparkSession.createDataFrame(pa.table({"wanted": buckets}))
    return entries_df.join(
        broadcast(buckets_df), col("bucket") == col("wanted"), "semi"
    )


def _digest_columns() -> dict[str, Column]:
    size = octet_length("text").cast("long") + ENTRY_BYTES
    return {"text_sha256": sha2("text", 256), "size": size}


class HashIndex:
    """An index of all distinct texts inserted so far, stored in a folder shared by the executors.

    Inserts are copy-on-write: only affected buckets are rewritten, into a new folder, and then a new
    directory version is committed. An interrupted insert leaves the index unchanged. Texts are
    compared after collapsing each run of ASCII whitespace to one space. Lowering ``hash_bits``
    lengthens the collision chains but does not change the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = KEY_BITS,
    ):
        self._folder = Location(spark, folder)
        self._versions = VersionStore(self._folder / "directory")
        self._bucket_bytes = bucket_bytes
        self.version = self._versions.latest()
        state = self._versions.read(self.version) if self.version else {}
        self._hash_bits = state.get("hash_bits", hash_bits)
        self.directory = BucketDirectory(
            np.array(state.get("local_depths", [0]), np.uint8)
        )
        # Maps each entries folder to its live buckets, ordered from oldest folder to newest.
        self._buckets_in: dict[str, list[int]] = state.get("buckets_in", {})

    def entries(self) -> DataFrame:
        """Return one row per distinct text."""
        spark = self._folder.spark
        entries_df = create_empty_df(spark, STORED)
        for age, (folder_name, buckets) in enumerate(
            reversed(self._buckets_in.items())
        ):
            stored_df = spark.read.schema(STORED).parquet(
                (self._folder / folder_name).literal
            )
            entries_df = entries_df.union(
                _filter_by_buckets(stored_df, buckets) if age else stored_df
            )
        return entries_df

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert a batch and return the deduplication result for each of its rows.

        The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``text_hash``. Across all batches, exactly one row is kept per text: the one with the smallest
        ID in the first batch containing it. Null IDs sort last, and duplicate rows each count toward
        ``group_size``. Null and empty texts are treated as equal.
        """
        version = self.version + 1
        normalized_text = regexp_replace(
            corpus.text_or_empty(), UNTIDY_SPACE, " "
        ).cast("binary")
        key = shiftrightunsigned(xxhash64("text"), 64 - self._hash_bits)
        texts_df = docs.select(
            corpus.doc_id(), corpus.text_hash(), normalized_text.alias("text")
        ).withColumn("key", shiftleft(key, KEY_BITS - self._hash_bits))
        digests_df = texts_df.withColumns(_digest_columns()).drop("text")
        digests_df = materialize(
            digests_df.withColumn("row_no", monotonically_increasing_id())
        )

        stored_df = self.entries()
        directory, replaced_buckets, output_buckets = self._make_room(
            digests_df, stored_df
        )
        incoming_df = texts_df.select(
            "key", "text", lit(version), "doc_id", lit(1).cast("long")
        )
        existing_df = _filter_by_buckets(stored_df, sorted(replaced_buckets)).select(
            *_IndexEntry.__slots__
        )
        folder_name = f"entries-{version}-{uuid.uuid4().hex}"
        merged_df = _merge_into_buckets(
            existing_df.union(incoming_df), directory, output_buckets
        )
        entries_df = write_table(merged_df, self._folder / folder_name)

        unchanged_buckets = {
            name: sorted(set(buckets) - replaced_buckets)
            for name, buckets in self._buckets_in.items()
        }
        self._publish(
            directory,
            {**unchanged_buckets, folder_name: output_buckets.tolist()},
            folder_name,
        )
        return _build_dedup_results(digests_df, entries_df, version)

    def _make_room(
        self, incoming_df: DataFrame, stored_df: DataFrame
    ) -> tuple[BucketDirectory, set[int], np.ndarray]:
        """Plan a batch's bucket splits and return the new directory, the stored buckets to replace,
        and the buckets to write. Only per-prefix size statistics are collected to the driver.
        """
        keys_df = incoming_df.select("key", "size", lit(True).alias("new")).union(
            stored_df.select("key", "size", lit(False))
        )
        total_bytes = keys_df.agg(F.sum("size")).first()[0] or 0
        required_bits = (total_bytes // self._bucket_bytes).bit_length() + 2
        prefix_bits = max(self.directory.depth, min(required_bits, MAX_DEPTH))
        prefix_stats = (
            keys_df.groupBy("key")
            .agg(F.max("size").alias("size"), F.max("new").alias("new"))
            .groupBy(shiftright("key", KEY_BITS - prefix_bits).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.max("new").alias("new"))
            .toArrow()
        )
        prefixes, sizes, is_new = (column.to_numpy() for column in prefix_stats.columns)
        old_buckets = self.directory.buckets_by_prefix(prefix_bits)
        is_affected = np.isin(old_buckets, old_buckets[prefixes[is_new]])
        prefix_sizes = np.bincount(prefixes, sizes, 1 << prefix_bits) * is_affected
        directory = self.directory.split(prefix_sizes, self._bucket_bytes)
        live_buckets = {
            bucket for buckets in self._buckets_in.values() for bucket in buckets
        }
        output_buckets = np.unique(
            directory.buckets_by_prefix(prefix_bits)[is_affected]
        )
        return (
            directory,
            live_buckets.intersection(old_buckets[is_affected].tolist()),
            output_buckets,
        )

    def _publish(
        self,
        directory: BucketDirectory,
        buckets_in: dict[str, list[int]],
        latest_folder: str,
    ) -> None:
        live_folders = {
            name: buckets
            for name, buckets in buckets_in.items()
            if buckets or name == latest_folder
        }
        state = {
            "hash_bits": self._hash_bits,
            "local_depths": directory.local_depths.tolist(),
            "buckets_in": live_folders,
        }
        self._versions.write(self.version + 1, state)
        self.version, self.directory, self._buckets_in = (
            self.version + 1,
            directory,
            live_folders,
        )


def _build_dedup_results(
    digests_df: DataFrame, entries_df: DataFrame, version: int
) -> DataFrame:
    """Join each row to its deduplication result by digest, without shuffling the texts again.

    Any number of rows may share the retained ID, so one is picked by aggregation, not a window.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", "text_hash", "row_no")
    first_rows_df = digests_df.groupBy("text_sha256").agg(
        F.min(sort_key)["row_no"].alias("first_row")
    )
    groups_df = entries_df.select("text_sha256", "since", "keep_id", "group_size")
    groups_df = groups_df.join(first_rows_df, "text_sha256")
    is_kept = (col("since") == version) & (col("row_no") == col("first_row"))
    return skew_aware_join(digests_df, groups_df, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "text_hash",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the :meth:`HashIndex.insert` results for one corpus, using an index in scratch space.

    Null and empty texts are treated as equal, and long texts are compared in full. One of each set
    of duplicate rows is kept. Empty input gives empty output, and other columns are ignored
    regardless of their names.
    """
    spark = docs.sparkSession
    return HashIndex(spark, create_scratch_folder(spark, "hash-index")).insert(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row for each distinct text: the one with the smallest ``doc_id``."""
    return corpus.select_kept_documents(docs, find_exact_duplicates(docs))
