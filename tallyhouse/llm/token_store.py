"""Store token ids in raw binary shards, with an index for constant-time document lookup.

Directory layout::

    shards/000000.bin   raw token ids as little-endian unsigned integers, in key order
    index/000000.bin    one index partition: its pilots, then one ``INDEX_ENTRY_DTYPE`` per slot
    keys/               a Parquet table that lists the documents
    manifest.json       written last, so a store without it is incomplete

A key's hash selects an index partition, whose minimal perfect hash maps the key to a slot. The
entry in that slot holds the location of the token ids. Keys are not stored in the index; a
fingerprint in each entry detects unknown keys. Tasks write shards and index partitions in parallel,
using deterministic file names and atomic renames, so task retries are idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.perfect_hash import (
    PILOT_DTYPE,
    compute_buckets,
    find_pilots,
    n_buckets,
    compute_slots,
)
from tallyhouse.llm.texts import chunked, get_start_offsets
from tallyhouse.llm.tokenizer_files import TokenizerFile
from tallyhouse.scratch import new_scratch_path, write_and_reload
from tallyhouse.skew import repartition_evenly, sum_before, with_running_aggregates
from tallyhouse.storage import Folder, resolve_task_filesystem

MANIFEST_FILE = "manifest.json"
# ``offset`` is the document's start position within its shard, in tokens.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
# Matches the seed of Spark's ``xxhash64``, which uses each column's hash to seed the next column.
HASH_SEED = 42
FETCH_BATCH_BYTES = 8 << 20

_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    output_dir: str | None = None,
    key: str = "doc_id",
    shard_text_bytes: int = 64 << 20,
    keys_per_part: int = 1 << 18,
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id``, and store the ids in ascending ``key`` order.

    ``output_dir`` must not exist; it defaults to a new directory in shared storage. Keys are
    integers or strings. Texts are shuffled once and tokenized by the task that writes their shard.

    Every row is stored. A null or empty text is stored as just ``end_id``, and null keys sort
    first. Rows with the same key, including exact duplicates, are distinguished by a zero-based
    ``occurrence``, ordered by text hash. Other columns are ignored. Empty input gives an empty
    store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, output_dir or new_scratch_path(spark, "tokens"))
    if folder.exists(""):
        raise FileExistsError(
            f"{folder.uri} exists; a token store needs a folder of its own"
        )
    id_type = "<u2" if max(tokenizer.last_id, end_id) < 1 << 16 else "<u4"
    texts = docs.select(F.col(key).alias("key"), F.col("text").cast("string"))

    locations = _write_shards(
        texts, folder.uri, tokenizer, end_id, id_type, shard_text_bytes
    )
    _add_occurrence_number(locations).write.parquet(f"{folder.uri}/keys")
    keys = spark.read.parquet(f"{folder.uri}/keys")
    # Only one row per shard and one per index partition are collected to the driver.
    shard_stats = keys.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    n_parts = max(-(-sum(n_keys for *_, n_keys in shard_stats) // keys_per_part), 1)
    key_counts = dict(_write_index(keys, folder.uri, n_parts).collect())
    token_counts = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
    manifest = {
        "key": key,
        "id_type": id_type,
        "end_id": end_id,
        "shard_tokens": [
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ],
        "part_keys": [key_counts.get(part, 0) for part in range(n_parts)],
    }
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(folder.uri)


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Use ``get`` and ``span`` in training loaders and ``fetch`` in Spark."""

    uri: str
    key: str
    id_type: str
    end_id: int
    shard_tokens: list[int]
    part_keys: list[int]

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open an existing store. ``uri`` must include a scheme, as in ``file:/data/tokens``."""
        with _open_input_file(uri, MANIFEST_FILE) as manifest:
            return cls(uri, **json.loads(manifest.read()))

    @cached_property
    def shard_starts(self) -> np.ndarray:
        return get_start_offsets(np.array(self.shard_tokens, np.int64))

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, in three reads: pilot, entry, ids."""
        lookup_key = (
            f"{occurrence}" if key is None else f"{occurrence}:{key}"
        ).encode()
        address = xxhash.xxh64_intdigest(lookup_key, HASH_SEED)
        fingerprint = xxhash.xxh64_intdigest(lookup_key, address)
        part = (address >> 1) % len(self.part_keys)
        if not (n_keys := self.part_keys[part]):
            return None
        hashes = np.array([[address], [fingerprint]], np.uint64)
        with _open_input_file(self.uri, _index_path(part)) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, compute_buckets(hashes[0], n_keys)[0]
            )
            (slot,) = compute_slots(*hashes, pilot, n_keys)
            (entry,) = _read_array(
                index_file,
                INDEX_ENTRY_DTYPE,
                slot,
                base=n_buckets(n_keys) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint:
            return None
        with _open_input_file(self.uri, _shard_path(entry["shard"])) as shard_file:
            return _read_array(
                shard_file, self.id_type, entry["offset"], entry["n_tokens"]
            )

    def span(self, start: int, n_tokens: int) -> np.ndarray:
        """Return up to ``n_tokens`` ids from global offset ``start``, stopping at the store's end.

        The range may cross document and shard boundaries, and takes one read per shard.
        """
        if start < 0 or n_tokens < 0:
            raise ValueError("start and n_tokens must not be negative")
        chunks = [np.zeros(0, self.id_type)]
        end = start + n_tokens
        after_first, after_last = np.searchsorted(self.shard_starts, [start + 1, end])
        for shard in range(max(after_first - 1, 0), after_last):
            local_range = np.array([start, end]) - self.shard_starts[shard]
            low, high = local_range.clip(0, self.shard_tokens[shard])
            if low < high:
                with _open_input_file(self.uri, _shard_path(shard)) as shard_file:
                    chunks.append(
                        _read_array(shard_file, self.id_type, low, high - low)
                    )
        return np.concatenate(chunks)

    def damaged_files(self, spark: SparkSession) -> DataFrame:
        """List each shard or index ``file`` not of size ``n_bytes``, e.g. after a partial copy.

        ``found_bytes`` is null for a missing file. Only sizes are compared; contents are not read.
        """
        bytes_per_id = np.dtype(self.id_type).itemsize
        expected_sizes = {
            _shard_path(shard): n * bytes_per_id
            for shard, n in enumerate(self.shard_tokens)
            if n
        }
        for part, n_keys in filter(itemgetter(1), enumerate(self.part_keys)):
            expected_sizes[_index_path(part)] = (
                n_buckets(n_keys) * PILOT_DTYPE.itemsize
                + n_keys * INDEX_ENTRY_DTYPE.itemsize
            )
        files = spark.createDataFrame(
            list(expected_sizes.items()), "file string, n_bytes long"
        )
        schema = "file string, n_bytes long, found_bytes long"
        file_sizes = repartition_evenly(files, "file").mapInArrow(self._measure, schema)
        return file_sizes.filter(~F.col("found_bytes").eqNullSafe(F.col("n_bytes")))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the key and ``occurrence`` of every document."""
        keys_df = spark.read.parquet(f"{self.uri}/keys")
        return keys_df.select(F.col("key").alias(self.key), "occurrence")

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Look up each row by key and ``occurrence``, which defaults to 0 if the column is absent.

        Returns both columns plus ``start`` (the document's global token offset), ``n_tokens`` and
        ``ids`` (packed little-endian unsigned 32-bit integers). The last three are null for an
        unknown key. Only keys and offsets are shuffled.
        """
        occurrence = (
            F.col("occurrence") if "occurrence" in requests.columns else F.lit(0)
        )
        request_keys = requests.select(F.col(self.key), occurrence.cast("long")).toDF(
            "key", "occurrence"
        )
        key_schema = f"key {dict(request_keys.dtypes)['key']}, occurrence long"
        hashed_keys = repartition_evenly(
            _with_hashes(request_keys, len(self.part_keys)), "part"
        )
        locations = hashed_keys.sortWithinPartitions("part").mapInArrow(
            self._locate, f"{key_schema}, {_LOCATION_SCHEMA}, start long"
        )
        # Unknown keys have a null shard, so partition them by key hash to avoid skew.
        repartitioned = repartition_evenly(
            locations, F.coalesce("shard", F.xxhash64("key"))
        )
        return (
            repartitioned.sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._load, f"{key_schema}, {_LOCATION_SCHEMA}, start long, ids binary"
            )
            .select(
                F.col("key").alias(self.key), "occurrence", "start", "n_tokens", "ids"
            )
        )

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_task_filesystem(self.uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{root}/{name}" for name in batch["file"].to_pylist()]
            )
            yield batch.append_column(
                "found_bytes", pa.array([f.size for f in file_infos], pa.int64())
            )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, part_batches in _group_sorted_batches(batches, "part"):
            # An empty partition uses a single placeholder entry that is never treated as a match.
            pilots = np.zeros(1, PILOT_DTYPE)
            entries = np.zeros(1, INDEX_ENTRY_DTYPE)
            if n_keys := self.part_keys[part]:
                with _open_input_file(self.uri, _index_path(part)) as index_file:
                    pilots = _read_array(index_file, PILOT_DTYPE, 0, n_buckets(n_keys))
                    entries = _read_array(
                        index_file, INDEX_ENTRY_DTYPE, 0, n_keys, base=pilots.nbytes
                    )
            for batch in part_batches:
                addresses, fingerprints = _get_hash_arrays(batch)
                key_pilots = pilots[compute_buckets(addresses, len(entries))]
                key_entries = entries[
                    compute_slots(addresses, fingerprints, key_pilots, len(entries))
                ]
                is_unknown = (key_entries["fingerprint"] != fingerprints) | (
                    n_keys == 0
                )
                location = {
                    name: key_entries[name] for name in ("shard", "offset", "n_tokens")
                }
                location["start"] = (
                    np.append(self.shard_starts, 0)[key_entries["shard"]]
                    + key_entries["offset"]
                )
                result = batch.select(["key", "occurrence"])
                for name, values in location.items():
                    column = pa.array(values.astype(np.int64), mask=is_unknown)
                    result = result.append_column(name, column)
                yield result

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in _group_sorted_batches(batches, "shard"):
            if shard is None:
                for batch in shard_batches:
                    yield batch.append_column("ids", pa.nulls(len(batch), pa.binary()))
                continue
            with _open_input_file(self.uri, _shard_path(shard)) as shard_file:
                for batch in shard_batches:
                    payloads = enumerate(self._payloads(shard_file, batch))
                    for row_indices, ids in chunked(payloads, FETCH_BATCH_BYTES):
                        yield batch.take(row_indices).append_column(
                            "ids", pa.array(ids, pa.binary())
                        )

    def _payloads(
        self, shard_file: pa.NativeFile, batch: pa.RecordBatch
    ) -> Iterator[bytes]:
        """Yield each row's packed token ids, coalescing reads of contiguous documents."""
        starts = batch["offset"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        ends = starts + lengths
        windows = starts * 4 // FETCH_BATCH_BYTES
        split_points = (
            np.flatnonzero((starts[1:] != ends[:-1]) | (np.diff(windows) != 0)) + 1
        )
        for run in np.split(np.arange(len(batch)), split_points):
            run_start = starts[run[0]]
            ids = _read_array(
                shard_file, self.id_type, run_start, ends[run[-1]] - run_start
            ).astype("<u4")
            yield from (
                ids[starts[i] - run_start : ends[i] - run_start].tobytes() for i in run
            )


def _write_shards(
    texts: DataFrame,
    uri: str,
    tokenizer: TokenizerFile,
    end_id: int,
    id_type: str,
    shard_text_bytes: int,
) -> DataFrame:
    """Write one shard per key range and return each row's ``key`` and token location."""
    spark = texts.sparkSession
    bytes_per_id = np.dtype(id_type).itemsize
    (n_bytes,) = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + INDEX_ENTRY_DTYPE.itemsize)
    ).first()
    n_shards = max(
        -(-(n_bytes or 0) // shard_text_bytes), spark.sparkContext.defaultParallelism
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encode = tokenizer.encoder(id_type)
        with _open_atomic_output(uri, _shard_path(shard)) as out:
            for batch in filter(len, batches):
                batch_offset = out.tell() // bytes_per_id
                lengths = (
                    np.array([out.write(ids) for ids in encode(batch["text"], end_id)])
                    // bytes_per_id
                )
                location = {
                    "shard": np.full(len(batch), shard),
                    "offset": batch_offset + get_start_offsets(lengths),
                }
                yield pa.record_batch(
                    {"key": batch["key"], **location, "n_tokens": lengths}
                )

    # The source partition id is only a tie-breaker that lets duplicate rows span several shards.
    sort_columns = ["key", "digest", "origin"]
    sorted_texts = (
        texts.withColumns(
            {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(n_shards, *sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    schema = f"key {dict(texts.dtypes)['key']}, {_LOCATION_SCHEMA}"
    return write_and_reload(
        sorted_texts.select("key", "text").mapInArrow(write_shard, schema)
    )


def _add_occurrence_number(locations: DataFrame) -> DataFrame:
    keyed_df = locations.withColumn("name", _build_lookup_key(F.lit(0)))
    n_preceding = sum_before(F.lit(1).cast("long"))
    return with_running_aggregates(
        keyed_df, ["name"], ["shard", "offset"], occurrence=n_preceding
    ).drop("name")


def _write_index(keys: DataFrame, uri: str, n_parts: int) -> DataFrame:
    """Write each non-empty index partition and return its key count. Hashing balances the sizes."""

    def write_partition(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        n_keys = len(table)
        addresses, fingerprints = _get_hash_arrays(table)
        pilots = find_pilots(addresses, fingerprints)
        entries = np.zeros(n_keys, INDEX_ENTRY_DTYPE)
        slots = compute_slots(
            addresses, fingerprints, pilots[compute_buckets(addresses, n_keys)], n_keys
        )
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name][slots] = table[name].to_numpy()
        with _open_atomic_output(uri, _index_path(part)) as out:
            out.write(pilots.tobytes() + entries.tobytes())
        return pa.table({"part": [part], "n_keys": [n_keys]})

    hashed_keys = _with_hashes(keys, n_parts).select(
        "part", "address", *INDEX_ENTRY_DTYPE.names
    )
    return hashed_keys.groupBy("part").applyInArrow(
        write_partition, "part long, n_keys long"
    )


def _build_lookup_key(occurrence: Column) -> Column:
    return F.concat_ws(":", occurrence.cast("string"), F.col("key").cast("string"))


def _with_hashes(keys: DataFrame, n_parts: int) -> DataFrame:
    lookup_key = _build_lookup_key(F.col("occurrence"))
    return keys.withColumns(
        {
            "address": F.xxhash64(lookup_key),
            "fingerprint": F.xxhash64(lookup_key, lookup_key),
            "part": F.shiftrightunsigned(F.xxhash64(lookup_key), 1) % n_parts,
        }
    )


def _get_hash_arrays(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        rows[name].to_numpy().view(np.uint64) for name in ("address", "fingerprint")
    ]


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int | None, Iterator]]:
    """Group batches sorted by a non-negative integer column into (value, batch slices) pairs."""

    def iter_slices() -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(np.diff(batch[column].fill_null(-1), prepend=-2))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch[column][start].as_py(), batch[start:end]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_slices(), itemgetter(0))
    )


def _shard_path(shard: int) -> str:
    return f"shards/{shard:06d}.bin"


def _index_path(part: int) -> str:
    return f"index/{part:06d}.bin"


def _read_array(
    file: pa.NativeFile, dtype, start: int, count: int = 1, base: int = 0
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    data = file.read_at(int(count) * itemsize, base + int(start) * itemsize)
    return np.frombuffer(data, dtype, int(count))


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    filesystem, root = resolve_task_filesystem(uri)
    return filesystem.open_input_file(f"{root}/{name}")


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary path and renaming it on success."""
    filesystem, root = resolve_task_filesystem(uri)
    parent_dir = f"{root}/{name}".rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as out:
        yield out
    filesystem.move(temp_path, f"{root}/{name}")
