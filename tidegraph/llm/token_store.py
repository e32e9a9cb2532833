"""Token ids in raw binary shards, with a minimal perfect hash index from document keys to their locations.

A store is a directory on any file system accessible to both Spark and PyArrow:

    ids/*.bin      the shards: raw little-endian unsigned ids, with documents in key order
    index/*.mph    the index partitions: the `perfect_hash` pilots, then one `RECORD` per key
    catalog-*/     Parquet, one row per document, for listing the keys
    manifest.json  the id width and ordered file list; written last, so it marks a complete store

A record's fingerprint is the key's 64-bit XXH64, which is one-to-one on 64-bit integers, so lookups
have no false positives. Each task attempt writes uniquely named files, and the manifest lists only
those from attempts that Spark committed. This also makes it safe to retry an interrupted write in
the same directory.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64
from tokenizers import Tokenizer

from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    pack_binary,
    unpack,
    iter_group_batches,
)
from tidegraph.llm.corpus import (
    SLICE_BYTES,
    corpus_job,
    cache_per_worker,
    null_to_empty,
    get_shuffle_partitions,
)
from tidegraph.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    get_bucket_indices,
    find_pilots,
    get_slot_indices,
)
from tidegraph.llm.text_encoder import text_encoder
from tidegraph.llm.vocabulary import read_tokenizer
from tidegraph.sources.files import create_marker, path_exists, qualified_path

RECORD = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
PLACE = ["shard", "offset", "n_tokens"]
PLACE_SCHEMA = "key bigint, shard bigint, offset bigint, n_tokens bigint"
MANIFEST = "manifest.json"
STARTED = "_TOKEN_STORE"

KEYS_PER_PART = 250_000
TOKENS_PER_READ = 1 << 16

# Matches the seed of Spark's `xxhash64`.
FINGERPRINT_SEED = 42


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    shards: int | None = None,
) -> "TokenStore":
    """Tokenize every text, append `end_id`, and write a new store at `path` in up to `shards` shards.

    Keys are integers. A null text is treated as empty and encodes to just `end_id`. Every row is written:
    null keys sort last, and rows with duplicate keys are ordered by a hash of their text. The index points
    to the first row of each key; `TokenStore.read_all` also returns the rest. Other columns are
    ignored. Texts are never truncated, and an empty input produces an empty store.

    A `path` without a scheme is resolved against Spark's default file system.

    Raises:
        FileExistsError: if `path` already exists and is not the output of an interrupted write.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer)
    width = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    qualified = qualified_path(spark, path)
    catalog_name = f"catalog-{uuid.uuid4().hex[:12]}"
    path = path if qualified == f"file:{path}" else qualified
    is_incomplete = path_exists(spark, f"{path}/{STARTED}") and not path_exists(
        spark, f"{path}/{MANIFEST}"
    )
    if path_exists(spark, path) and not is_incomplete:
        raise FileExistsError(f"{path} exists already.")
    create_marker(spark, f"{path}/{STARTED}")
    filesystem, root = _resolve_filesystem(path)
    for subdir in ("ids", "index"):
        filesystem.create_dir(f"{root}/{subdir}")

    with corpus_job(spark):
        order = [col("key").asc_nulls_last(), xxhash64("text")]
        rows = docs.select(
            col(key).cast("bigint").alias("key"), null_to_empty(text).alias("text")
        )
        sorted_df = rows.repartitionByRange(
            shards or get_shuffle_partitions(docs), *order
        ).sortWithinPartitions(*order)
        encoder = cache_per_worker(
            spark, text_encoder, tokenizer_json, "H" if width == 2 else "I"
        )
        write_shard = partial(
            _write_shard, path=path, encoder=encoder, end_id=end_id, width=width
        )
        sorted_df.mapInArrow(write_shard, f"{PLACE_SCHEMA}, file string").write.parquet(
            f"{path}/{catalog_name}"
        )

        catalog = spark.read.parquet(f"{path}/{catalog_name}")
        shard_sizes = catalog.groupBy("shard", "file").agg(
            *named(ids="sum(n_tokens)", documents="count(*)")
        )
        shard_list = sorted(shard_sizes.collect())
        parts = max(
            math.ceil(sum(shard.documents for shard in shard_list) / KEYS_PER_PART),
            get_shuffle_partitions(docs),
        )
        index_df = _by_part(_first_location_per_key(catalog), parts)
        part_list = index_df.mapInArrow(
            partial(_write_index, path=path), "part long, file string, keys long"
        ).collect()

    starts = lengths_to_offsets([shard.ids for shard in shard_list]).tolist()
    manifest = {
        "id_bytes": width,
        "catalog": catalog_name,
        "shards": [
            shard.asDict() | {"start": start}
            for shard, start in zip(shard_list, starts, strict=False)
        ],
        "index_parts": parts,
        "index": [part.asDict() for part in sorted(part_list)],
    }
    with filesystem.open_output_stream(f"{root}/{MANIFEST}.partial") as stream:
        stream.write(json.dumps(manifest, indent=1).encode())
    filesystem.move(f"{root}/{MANIFEST}.partial", f"{root}/{MANIFEST}")
    return TokenStore(path)


class TokenStore:
    """Reader for a complete store. Rows are `(key, start, n_tokens, ids)`, where `start` is the global token offset.

    Opening a store does not use a Spark session, so `path` must have a scheme unless it is local.
    """

    def __init__(self, path: str):
        self.path = path
        with self._open(MANIFEST) as stream:
            manifest = json.loads(stream.read())
        self.catalog = manifest.get("catalog", "catalog")
        self.id_type = np.dtype(f"<u{manifest['id_bytes']}")
        self.shards = {shard["shard"]: shard for shard in manifest["shards"]}
        self.index_parts = manifest["index_parts"]
        self.index = {part["part"]: part for part in manifest["index"]}

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes three reads and no Spark job, regardless of store size."""
        digest = xxhash.xxh64_intdigest(
            key.to_bytes(8, "little", signed=True), FINGERPRINT_SEED
        )
        fingerprint = np.array([digest], np.uint64).view(np.int64)
        part = self.index.get(int(fingerprint[0]) % self.index_parts)
        if part is None:
            return None
        with self._open(part["file"]) as index_file:
            pilot = _read_items(
                index_file,
                PILOT_DTYPE,
                get_bucket_indices(fingerprint, part["keys"])[0],
            )
            slot = get_slot_indices(fingerprint, pilot, part["keys"])[0]
            (record,) = _read_items(
                index_file,
                RECORD,
                slot,
                after=PILOT_DTYPE.itemsize * bucket_count(part["keys"]),
            )
        if record["fingerprint"] != fingerprint[0]:
            return None
        with self._open(self.shards[record["shard"]]["file"]) as shard_file:
            return _read_items(
                shard_file, self.id_type, record["offset"], record["n_tokens"]
            )

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Read one document per row of a single-column DataFrame of keys. Null and missing keys are skipped.

        `ids` is an `array<int>` or, if `packed`, a binary value of little-endian 32-bit integers.
        """
        return self._fetch(self._locate(keys), packed)

    def read_all(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Read every document, locating unindexed rows (null or duplicate keys) through the catalog."""
        catalog = spark.read.parquet(f"{self.path}/{self.catalog}").drop("file")
        indexed = _first_location_per_key(catalog)
        unindexed = catalog.join(
            indexed.select("shard", "offset"), ["shard", "offset"], "left_anti"
        )
        return self._fetch(
            self._locate(indexed.select("key")).unionByName(unindexed), packed
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        lookup_keys = keys.toDF("key").select(col("key").cast("bigint")).dropna()
        return _by_part(lookup_keys, self.index_parts).mapInArrow(
            self._look_up, PLACE_SCHEMA
        )

    def _fetch(self, locations: DataFrame, packed: bool) -> DataFrame:
        clustered = locations.repartition(
            "shard", expr(f"offset DIV {TOKENS_PER_READ}")
        ).sortWithinPartitions(*PLACE)
        schema = f"key bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return clustered.mapInArrow(
            partial(self._read_documents, packed=packed), schema
        )

    def _look_up(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_part = None
        for key_batch in chain.from_iterable(
            iter_group_batches([batch], "part") for batch in batches
        ):
            part = self.index.get(key_batch["part"][0].as_py())
            if part is None:
                continue
            if part is not loaded_part:
                with self._open(part["file"]) as index_file:
                    pilots = _read_items(
                        index_file, PILOT_DTYPE, 0, bucket_count(part["keys"])
                    )
                    records, loaded_part = (
                        _read_items(
                            index_file, RECORD, 0, part["keys"], after=pilots.nbytes
                        ),
                        part,
                    )
            fingerprints = key_batch["fingerprint"].to_numpy()
            candidates = records[
                get_slot_indices(
                    fingerprints,
                    pilots[get_bucket_indices(fingerprints, len(records))],
                    len(records),
                )
            ]
            columns = {"key": key_batch["key"]} | {
                name: candidates[name].astype(np.int64) for name in PLACE
            }
            yield pa.record_batch(columns).filter(
                candidates["fingerprint"] == fingerprints
            )

    def _read_documents(
        self, batches: Iterable[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            current_shard = None
            for locations in chain.from_iterable(
                iter_group_batches([batch], "shard") for batch in batches
            ):
                shard = self.shards[locations["shard"][0].as_py()]
                if shard is not current_shard:
                    stack.close()
                    shard_file, current_shard = (
                        stack.enter_context(self._open(shard["file"])),
                        shard,
                    )
                offsets, counts = (
                    locations["offset"].to_numpy(),
                    locations["n_tokens"].to_numpy(),
                )
                for chunk in bounded_slices(counts, SLICE_BYTES):
                    documents = list(
                        map(
                            partial(_read_items, shard_file, self.id_type),
                            offsets[chunk],
                            counts[chunk],
                        )
                    )
                    ids, doc_offsets = np.concatenate(documents).astype(
                        "<i4"
                    ), lengths_to_offsets(counts[chunk])
                    ids_column = (
                        pack_binary(ids, doc_offsets)
                        if packed
                        else pa.ListArray.from_arrays(doc_offsets, ids)
                    )
                    columns = [
                        locations["key"][chunk],
                        shard["start"] + offsets[chunk],
                        counts[chunk],
                        ids_column,
                    ]
                    yield pa.record_batch(columns, ["key", "start", "n_tokens", "ids"])

    def _open(self, name: str) -> pa.NativeFile:
        filesystem, root = _resolve_filesystem(self.path)
        return filesystem.open_input_file(f"{root}/{name}")


def _first_location_per_key(catalog: DataFrame) -> DataFrame:
    """Return the location of the first row for each non-null key."""
    first_locations = (
        catalog.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min(struct(*PLACE)).alias("place"))
    )
    return first_locations.select("key", "place.*")


def _by_part(rows: DataFrame, parts: int) -> DataFrame:
    fingerprint = xxhash64("key")
    hashed_df = rows.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, lit(parts))}
    )
    return hashed_df.repartition("part").sortWithinPartitions("part")


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    path: str,
    encoder: Callable,
    end_id: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    encode = encoder()
    end_token = end_id.to_bytes(width, "little")
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    (filesystem, root), name = (
        _resolve_filesystem(path),
        f"ids/{shard:06d}-{uuid.uuid4().hex[:12]}.bin",
    )
    with filesystem.open_output_stream(f"{root}/{name}") as stream:
        for batch in chain([first_batch], batches):
            ids, offsets = unpack(
                pc.binary_join_element_wise(encode(batch["text"]), end_token, b""),
                f"<u{width}",
            )
            stream.write(ids)
            counts, offsets = np.diff(offsets), tokens_written + offsets
            columns = [
                batch["key"],
                np.full(len(batch), shard),
                offsets[:-1],
                counts,
                pa.repeat(name, len(batch)),
            ]
            yield pa.record_batch(columns, ["key", *PLACE, "file"])
            tokens_written = offsets[-1]


def _write_index(
    batches: Iterable[pa.RecordBatch], path: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(path)
    for keys in iter_group_batches(batches, "part"):
        part = keys["part"][0].as_py()
        fingerprints = keys["fingerprint"].to_numpy()
        pilots = find_pilots(fingerprints)
        records = np.empty(len(keys), RECORD)
        slots = get_slot_indices(
            fingerprints, pilots[get_bucket_indices(fingerprints, len(keys))], len(keys)
        )
        for field in RECORD.names:
            records[field][slots] = keys[field].to_numpy()
        name = f"index/{part:06d}-{uuid.uuid4().hex[:12]}.mph"
        with filesystem.open_output_stream(f"{root}/{name}") as stream:
            stream.write(pilots.tobytes() + records.tobytes())
        yield pa.record_batch({"part": [part], "file": [name], "keys": [len(keys)]})


def _read_items(
    file: pa.NativeFile, dtype: np.dtype, first: int, count: int = 1, after: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, after + int(first) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop does not percent-encode local paths, so they cannot be parsed as URIs.
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
