"""Near duplicates by SimHash fingerprints and ball hashing.

Two fingerprints within ``radius`` bits of each other have a value in between
that is within half the radius of both. So every fingerprint emits all variants
within half the radius, equal variants meet, and their fingerprints are linked.

At radius 4 that is 2,081 variants for each fingerprint. They are not shuffled
one by one: fingerprints are sent to the regions (leading bits of the variant)
that their variants fall in, a few dozen, and each region writes out its own
variants, in slices small enough for memory. Near copies of one text crowd into
few regions; those are split by further bits, so that many tasks share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.common import number_rows, saved, splittable
from tallyframe.llm.components import connected_components, forest

BITS = 64
AT_ONCE = 2_000_000  # variants held in memory at once
PER_REGION = 2_000  # fingerprints for each region of variants, on average
CROWDED = 16_000_000  # a region with more variants is split
SPLIT_BITS = 6  # by so many bits at a time


def fingerprint(text: str, shingle: int = 4, block: int = 100_000) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    shingle's hash is the XXH64 (seed 42) of its words joined by spaces; a text
    with fewer words is one shingle, and one without words has fingerprint 0.
    Repeated shingles count each time. A bit is set if over half the hashes
    have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    ends = ends[size - 1:] - 1
    ones = np.zeros(BITS, np.int64)
    for n in range(0, len(starts), block):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[n:n + block].tolist(), ends[n:n + block].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """Rows ``(id, fingerprint)``, the 64 bits as a signed integer. Null counts as empty."""
    schema = docs.select(id_col).schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or "", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def flips(bits: int, most: int) -> list[tuple[int, int]]:
    """All ways to flip up to ``most`` of the lowest ``bits`` bits: (mask, number of flips)."""
    return [(sum(1 << bit for bit in chosen), n)
            for n in range(min(most, bits) + 1) for chosen in combinations(range(bits), n)]


def variant_links(prints: np.ndarray, left: np.ndarray, bits: int,
                  radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints that share a variant, as pairs of arrays.

    All variants agree in the bits above the lowest ``bits``; ``left`` is how
    many of the lowest bits each fingerprint may still flip. Where that makes
    too many variants, the next bit splits them into two slices. Of the
    fingerprints that share a variant, each is linked to the first.
    """
    counts = np.array([sum(math.comb(bits, n) for n in range(most + 1))
                       for most in range(radius // 2 + 1)])
    if len(prints) < 2:
        return
    if bits and counts[left].sum() > AT_ONCE:
        bit = np.uint64(1 << (bits - 1))
        for wanted in (0, bit):
            flip = (prints & bit) != wanted
            here = ~flip | (left > 0)
            yield from variant_links(prints[here], (left - flip)[here], bits - 1, radius)
        return
    low = np.uint64((1 << bits) - 1)
    owners, variants = [], []
    for most in range(radius // 2 + 1):
        own = np.flatnonzero(left == most)
        masks = np.array([mask for mask, _ in flips(bits, most)], np.uint64)
        owners.append(np.repeat(own, len(masks)))
        variants.append(((prints[own] & low)[:, None] ^ masks).ravel())
    owners, variants = np.concatenate(owners), np.concatenate(variants)
    ordered = np.sort(variants)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return
    place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    chosen = np.flatnonzero(shared[place] == variants)
    chosen = chosen[np.argsort(place[chosen], kind="stable")]
    place, owners = place[chosen], owners[chosen]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    leaders = np.repeat(owners[first], np.diff(np.append(first, len(place))))
    a, b = prints[leaders], prints[owners]
    near = (a != b) & (np.bitwise_count(a ^ b) <= radius)
    if near.any():
        yield a[near], b[near]


def variant_regions(prints: DataFrame, top: int, radius: int) -> DataFrame:
    """Rows ``(bits, region, fingerprint, left)``: the regions of each fingerprint's variants.

    Variants of a region agree in all but the lowest ``bits`` bits, of which the
    fingerprint may still flip ``left``. Regions have ``top`` leading bits, or
    more where they would hold over ``CROWDED`` variants.
    """
    bits, step, finished = BITS, top, []
    rows = prints.select(F.lit(0).cast("long").alias("region"), "fingerprint", F.lit(radius // 2).alias("left"))
    while True:
        step = min(step, bits)
        bits -= step
        own = F.shiftrightunsigned("fingerprint", bits).bitwiseAND(F.lit((1 << step) - 1))
        flipped = F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(n).alias("flips"))
                            for mask, n in flips(step, radius // 2)])
        rows = rows.select("region", "fingerprint", "left", F.inline(flipped)).where("flips <= left").select(
            F.shiftleft("region", step).bitwiseOR(own.bitwiseXOR(F.col("mask"))).alias("region"),
            "fingerprint", (F.col("left") - F.col("flips")).alias("left"))
        variants = F.array(*[F.lit(sum(math.comb(bits, n) for n in range(most + 1)))
                             for most in range(radius // 2 + 1)])
        crowded = saved(rows.groupBy("region").agg(F.sum(variants[F.col("left")]).alias("variants"))
                        .where(F.col("variants") > CROWDED).select("region")) if bits else None
        split = crowded is not None and not crowded.isEmpty()
        done = rows.join(F.broadcast(crowded), "region", "left_anti") if split else rows
        finished.append(done.select(F.lit(bits).alias("bits"), "region", "fingerprint", "left"))
        if not split:
            return reduce(DataFrame.union, finished)
        rows, step = rows.join(F.broadcast(crowded), "region", "left_semi"), SPLIT_BITS


def near_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct integers in ``fingerprint``. Fingerprints that
    reach each other over steps of at most ``radius`` bits are connected by the
    links returned; a dense group gets one link for each member and region, not
    one for each pair. ``radius`` is even.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    # More fingerprints get more regions, so that a region's share stays alike.
    top = max(2, math.ceil(math.log2(prints.count() / PER_REGION + 1)))

    def collide(rows: pa.Table) -> pa.Table:
        held = rows["fingerprint"].to_numpy().view(np.uint64)
        nodes = roots = np.array([], np.uint64)
        for a, b in variant_links(held, rows["left"].to_numpy(), rows["bits"][0].as_py(), radius):
            nodes, roots = forest(np.concatenate([nodes, a]), np.concatenate([roots, b]))
        return pa.table({"a": nodes.view(np.int64), "b": roots.view(np.int64)})

    return variant_regions(prints, top, radius).groupBy("bits", "region").applyInArrow(
        collide, "a long, b long").where("a <> b")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int,
             radius: int) -> tuple[DataFrame, DataFrame]:
    """Rows ``(id, fingerprint)`` and the component of each fingerprint."""
    prints = saved(fingerprints(docs, id_col, text_col, shingle)
                   .select(F.col(id_col).alias("id"), "fingerprint"))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    groups = connected_components(near_fingerprints(distinct, radius), "a", "b")
    return prints, saved(distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``(id, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like any other. Ids may repeat; a null id is never the smallest
    unless the whole component has none. ``fingerprint`` is 16 hex digits.
    """
    prints, placed = _grouped(docs, id_col, text_col, shingle, radius)
    roots = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    roots = placed.join(splittable(roots), "component").select("fingerprint", "component_id")
    return prints.join(roots, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        .alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, radius: int = 4) -> DataFrame:
    """The row with the smallest id of each component, with all its columns."""
    docs, row = number_rows(docs, id_col)
    _, placed = _grouped(docs, row, text_col, shingle, radius)
    kept = placed.groupBy("component").agg(F.min("smallest").alias(row))
    return docs.join(kept.select(row), row, "left_semi").drop(row)
