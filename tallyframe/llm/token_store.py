"""Token-id files with constant-time access by document key.

``write_store`` tokenizes documents in ascending key order and writes their raw
ids to shard files, one after another. An index maps each key to its place: a
minimal perfect hash sends the n keys of a bucket to n slots without gaps, and
each slot stores the key's fingerprint, shard, offset and length. A look-up
hashes the key, compares the fingerprint and reads one range of one file.

Layout of a store::

    ids/<number>.ids   raw ids, little-endian, 2 bytes each (4 if the vocabulary needs them)
    index              Parquet: bucket, hash levels, slots (about 100,000 keys a row)

The folder must be one that every executor can reach: a shared file system or
an object store that pyarrow can open.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.chunks import ChunkEncoder, few_at_a_time
from tallyframe.llm.common import open_path, saved

KEYS_PER_BUCKET = 100_000
SLOT = np.dtype([("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"),
                 ("length", "<i8"), ("start", "<i8")])


def hashed(keys: np.ndarray, level: int) -> np.ndarray:
    """64-bit mix of integer keys. For one level, different keys have different values."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash: at each, the cells that one key alone hits.

    Keys that share a cell go on to the next level. ``keys`` must be distinct.
    """
    levels = []
    while len(keys):
        size = 2 * len(keys)
        cells = (hashed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(cells, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[cells]]
    return levels


def slots_of(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; any slot, or -1, for a key that was not hashed."""
    slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for n, alone in enumerate(levels):
        cells = (hashed(keys[left], n) % np.uint64(len(alone))).astype(np.int64)
        found = alone[cells]
        ranks = np.cumsum(alone) - 1
        slots[left[found]] = before + ranks[cells[found]]
        before += int(ranks[-1]) + 1
        left = left[~found]
    return slots


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """A function from texts to unsigned 32-bit ids, for a tokenizer file's content.

    It stays in a worker from task to task, with the chunks that it remembers.
    """
    from tokenizers import Tokenizer

    loaded, settings = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    loaded.encode_special_tokens = True  # in a text, their names are ordinary text
    split = settings.get("pre_tokenizer") or {}
    if (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True) and not settings.get("normalizer")):
        tokens = loaded.model.tokenize
        return ChunkEncoder(lambda new: [[t.id for t in tokens(token)] for token in new]).encode
    return lambda texts: [np.array(x.ids, "<u4").tobytes()
                          for x in loaded.encode_batch(texts, add_special_tokens=False)]


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of ``docs`` and their index to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizers JSON file; ``end_id`` follows
    each document's ids. Keys are integers. A null text has the end id only.
    Rows that repeat a key lie next to each other, and the key leads to all of
    them. Rows without a key come first; no key leads to them.
    """
    spark = docs.sparkSession
    vocabulary = max([end_id, *json.loads(tokenizer)["model"]["vocab"].values()])
    width = "<u2" if vocabulary < 2**16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt writes a file of its own, so a repeated task harms nothing.
        encode, shard = _encoder(tokenizer), TaskContext.get().taskAttemptId()
        system, folder = open_path(f"{path}/ids")
        system.create_dir(folder, recursive=True)
        at = 0
        with system.open_output_stream(f"{folder}/{shard}.ids") as file:
            for batch in batches:
                keys = batch.column(0).cast(pa.int64())
                first = 0
                for texts in few_at_a_time(batch.column(1)):
                    ids = [np.frombuffer(x + end, "<u4").astype(width)
                           for x in encode([text or "" for text in texts])]
                    file.write(b"".join(x.tobytes() for x in ids))
                    lengths = np.array([len(x) for x in ids], np.int64)
                    offsets = at + np.cumsum(lengths) - lengths
                    at += int(lengths.sum())
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(first, len(ids)), pa.array(np.full(len(ids), shard)),
                         pa.array(offsets), pa.array(lengths)],
                        names=["key", "shard", "offset", "length"])
                    first += len(ids)

    places = saved(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
                   .repartitionByRange("key").sortWithinPartitions("key")
                   .mapInArrow(write, "key long, shard long, offset long, length long"))
    # One row per shard file: few enough for one ordered window and a broadcast.
    shards = places.groupBy("shard").agg(F.min("key").alias("first"), F.sum("length").alias("ids"))
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    keyed = (places.where("key is not null").join(F.broadcast(shards), "shard")
             .groupBy("key").agg(F.min("shard").alias("shard"), F.min("offset").alias("offset"),
                                 F.sum("length").alias("length"),
                                 F.min(F.col("base") + F.col("offset")).alias("start")))
    buckets = places.count() // KEYS_PER_BUCKET + 1

    def build(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        levels = perfect_hash(keys)
        slots = np.zeros(len(keys), SLOT)
        order = slots_of(levels, keys)
        slots["fingerprint"][order] = hashed(keys, -1)
        for name in ("shard", "offset", "length", "start"):
            slots[name][order] = rows[name].to_numpy()
        return pa.table({"bucket": rows["bucket"][:1],
                         "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                         "levels": [np.packbits(np.concatenate(levels)).tobytes()],
                         "slots": [slots.tobytes()]})

    (keyed.withColumn("bucket", _bucket("key", buckets)).groupBy("bucket")
     .applyInArrow(build, "bucket int, sizes array<long>, levels binary, slots binary")
     .withColumn("buckets", F.lit(buckets)).withColumn("width", F.lit(width))
     .write.parquet(f"{path}/index"))


def look_up(spark: SparkSession, path: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows ``(id, start, ids)`` for the distinct keys in ``keys`` that the store holds.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers, end id included.
    """
    index = spark.read.parquet(f"{path}/index")
    settings = index.select("buckets", "width").first()
    names = ["key", "shard", "offset", "length", "start"]
    place_type = ", ".join(f"{name} long" for name in names)
    if settings is None:
        return spark.createDataFrame([], f"{id_col} long, start long, ids binary")
    width = np.dtype(settings["width"])

    def find(wanted: pa.Table, held: pa.Table) -> pa.Table:
        if not len(held) or not len(wanted):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        row = held.to_pylist()[0]
        cells = np.unpackbits(np.frombuffer(row["levels"], np.uint8)).astype(bool)
        levels = np.split(cells[:sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
        asked = wanted["key"].to_numpy()
        slots = np.frombuffer(row["slots"], SLOT)[slots_of(levels, asked)]
        known = slots["fingerprint"] == hashed(asked, -1)
        return pa.table({"key": asked[known], **{n: slots[n][known] for n in names[1:]}})

    wanted = (keys.select(F.col(id_col).cast("long").alias("key")).where("key is not null")
              .distinct().withColumn("bucket", _bucket("key", settings["buckets"])))
    places = (wanted.groupBy("bucket").cogroup(index.groupBy("bucket"))
              .applyInArrow(find, place_type))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_path(f"{path}/ids")
        name, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, ids = batch.slice(start, 1000), []
                for shard, offset, length in zip(*(part[n].to_pylist() for n in names[1:4])):
                    if shard != name:
                        name, file = shard, system.open_input_file(f"{folder}/{shard}.ids")
                    packed = file.read_at(length * width.itemsize, offset * width.itemsize)
                    ids.append(np.frombuffer(packed, width).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["start"], pa.array(ids, pa.binary())],
                    names=[id_col, "start", "ids"])

    return (places.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
            .mapInArrow(read, f"`{id_col}` long, start long, ids binary"))
