"""Near-duplicate vectors by comparing ranges of vectors with each other.

Distinct vectors are packed into ranges of some thousands. A Cartesian product
brings every two ranges together, and a task compares them by matrix products.
The product re-reads the stored ranges instead of copying them through a
shuffle, so disk grows with the number of vectors, although the comparisons
grow with its square. Single precision settles all pairs but those close to the
limit, which are computed again in double precision. What leaves a task is a
number of links and one connecting link for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved
from tallyframe.llm.components import connected_components, forest

RANGE = 16_000  # vectors of a range, at most
RANGE_BYTES = 8_000_000  # the same for long vectors, in bytes
SLICE = 4_000_000  # pairs that are compared at a time
TASKS = 40  # a side of the product has as many partitions, or a third of its ranges


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros.

    Cosines do not change with length, so large or tiny vectors are scaled first.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows / np.abs(rows).max(axis=1, keepdims=True)


def _near(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    lengths = np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
    return (a * b).sum(1) / lengths >= cosine


def _pairs(a: np.ndarray, b: np.ndarray, cosine: float, same: bool
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of linked vectors; each pair once if both are the ``same``."""
    single = [(x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32) for x in (a, b)]
    rounding = (a.shape[1] + 4) * 2.0**-23  # above the error of a product in single precision
    step = max(1, SLICE // len(b))
    for start in range(0, len(a), step):
        after = start if same else 0
        products = single[0][start:start + step] @ single[1][after:].T
        i, j = np.divmod(np.flatnonzero(products >= cosine - rounding), products.shape[1])
        linked = products[i, j] >= cosine + rounding
        i, j = i + start, j + after
        unsure = np.flatnonzero(~linked)
        for some in np.split(unsure, range(50_000, len(unsure), 50_000)):
            linked[some] = _near(a[i[some]], b[j[some]], cosine)
        if same:
            linked &= i < j
        if linked.any():
            yield i[linked], j[linked]


def _links(vectors: DataFrame, count: int, size: int, cosine: float) -> DataFrame:
    """Rows ``(node, links, other)`` from ``count`` or fewer distinct vectors ``(node, copies, vector)``."""
    most = max(1, min(RANGE, RANGE_BYTES // (8 * size)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            while len(batch):
                part, batch = batch.slice(0, most - number), batch.slice(most - number)
                held.append((part["node"].to_numpy(), part["copies"].to_numpy(), _matrix(part["vector"], size)))
                number += len(part)
                if number == most:
                    yield packed(held)
                    held, number = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate(parts).tobytes()], pa.binary()) for parts in zip(*held, strict=True)],
            names=["nodes", "copies", "vectors"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from compare(*(column[row].as_py() for column in batch.columns))

    def compare(first: int, *columns) -> Iterator[pa.RecordBatch]:
        nodes, copies, vectors = (np.frombuffer(x, t) for x, t in zip(columns[:3], (int, int, float)))
        second, *columns = columns[3:]
        others, other_copies, other_vectors = (
            np.frombuffer(x, t) for x, t in zip(columns, (int, int, float)))
        links, other_links = np.zeros(len(nodes), int), np.zeros(len(others), int)
        ends, roots = [], []
        for i, j in _pairs(vectors.reshape(-1, size), other_vectors.reshape(-1, size), cosine, first == second):
            links += np.bincount(i, other_copies[j], len(nodes)).astype(int)
            other_links += np.bincount(j, copies[i], len(others)).astype(int)
            tree = forest(nodes[i], others[j])
            ends.append(tree[0])
            roots.append(tree[1])
        if not ends:
            return
        reached, root = forest(np.concatenate(ends), np.concatenate(roots))
        total = np.zeros(len(reached), int)
        for some, number in ((nodes, links), (others, other_links)):
            linked = number > 0
            np.add.at(total, np.searchsorted(reached, some[linked]), number[linked])
        yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(total), pa.array(root)],
                                         names=["node", "links", "other"])

    # Few partitions, so that ranges are full.
    ranges = saved(vectors.coalesce(count // most + 1).mapInArrow(
        pack, "nodes binary, copies binary, vectors binary")
        .select(F.monotonically_increasing_id().alias("range"), "*"))
    ranges = ranges.coalesce(max(TASKS, ranges.count() // 3))
    others = ranges.toDF(*(f"other_{name}" for name in ranges.columns))
    return (ranges.join(others.hint("shuffle_replicate_nl"), F.col("range") <= F.col("other_range"))
            .mapInArrow(join, "node long, links long, other long"))


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``(id, n_links, component_id, kept)``.

    Vectors are linked when their cosine, in double precision, is at least
    ``cosine`` (over 0). Vectors that are null, empty or zero, or hold a null or
    non-finite component, have no links. Vectors of different lengths compare as
    if the shorter one ended in zeros. ``component_id`` is the smallest id
    reachable over links; that vector is ``kept``. Ids are unique integers;
    equal vectors are compared once.
    """
    vector = F.col(vector_col)
    if rows.schema[vector_col].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"),
                       F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    count, size = rows.agg(F.count("vector"), F.max(F.size("vector"))).first()
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    links = saved(_links(distinct, count, max(size or 1, 1), cosine))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "node", "other")
    # Copies find each other by a digest, which is much shorter than a vector. Adding 0 turns -0 into 0.
    digest = F.sha2(F.transform("vector", lambda x: x + F.lit(0.0)).cast("string"), 256)
    rows = rows.select("id", F.unhex(digest).alias("digest"))
    copies = rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    known = copies.join(counts, "node", "left").join(groups, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
