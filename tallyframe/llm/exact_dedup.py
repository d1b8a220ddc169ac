"""Exact duplicates by deterministic block naming.

Each text is cut into fixed-size blocks. Spark sorts or hashes equal blocks
together and names them all by one integer: the smallest row number that holds
this block at this place. Adjacent names are then paired and the pairs named in
the same way, until one name is left for each text. Names come from the blocks
themselves, not from digests, so two texts get the same name only if they are
equal, and the same input always gets the same names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import ascii_lower, number_rows, saved, splittable

BLOCK = 32_768  # bytes; most texts are one block
COMMON = 1_000  # a block is common if it is more than one in this many


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the ``keys`` beyond size and place, which are not null, by ``name``.

    Aggregate and join use the same keys, so the distinct blocks are shuffled
    once. All copies of a block would meet in one task of that join. Common
    blocks therefore stay out of it: there are fewer than ``COMMON`` of them,
    32 MB at most, so their names are broadcast and the copies stay where they
    are. Digests only tell which way a block goes; names come from whole blocks.
    """
    keys = ["size", "place", *keys]
    digest = F.xxhash64(*keys)
    counts = saved(parts.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = digest.isin([row["digest"] for row in counts.where(
        F.col("n") * COMMON > total).select("digest").collect()])

    def named(some: DataFrame, names: DataFrame) -> DataFrame:
        return some.join(names, keys).select("row", "size", "place", "name")

    def smallest(some: DataFrame) -> DataFrame:
        return some.groupBy(keys).agg(F.min("row").alias("name"))

    often, seldom = parts.where(common), parts.where(~common)
    return named(often, F.broadcast(smallest(often))).union(named(seldom, smallest(seldom)))


def text_names(docs: DataFrame, row: str, text_col: str, block: int = BLOCK) -> DataFrame:
    """Rows ``(row, size, name)``: texts are equal if and only if size and name are.

    ``row`` is a unique integer column. A-Z count as a-z; a null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The number of blocks comes from the raw text, whose size lower-casing does not change;
    # exploding the blocks themselves would lower-case each text several times.
    last = ((F.greatest("size", F.lit(1)) - 1) / block).cast("int")
    blocks = (docs.select(F.col(row).alias("row"), F.octet_length(text).alias("size"),
                          ascii_lower(text).cast("binary").alias("bytes"))
              .select("row", "size", "bytes", F.explode(F.sequence(F.lit(0), last)).alias("place"))
              .select("row", "size", "place", F.substring(
                  F.col("bytes"), F.col("place") * block + 1, F.lit(block)).alias("block")))
    names = saved(_named(blocks, ["block"]))
    # Texts of one size have as many blocks, so they are done in the same step.
    longest = names.agg(F.max("size")).first()[0] or 0
    done = []
    for _ in range(math.ceil(math.log2(max(1, math.ceil(longest / block))))):
        one = F.col("size") <= block
        done.append(names.where(one))
        block *= 2
        # The last block may have no partner, but then it has none in any text of this size.
        left, right = (F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (names.where(~one).groupBy("row", "size", F.floor(F.col("place") / 2).alias("place"))
                 .agg(left.alias("left"), F.coalesce(right, left).alias("right")))
        names = saved(_named(pairs, ["left", "right"]))
    for part in done:
        names = names.union(part)
    return names.select("row", "size", "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block: int = BLOCK, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``(id, keep_id, group_size, kept)`` and the ``carry`` columns.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest id stays (``keep_id``).
    Rows that repeat an id are documents of their own, and of several rows with
    the largest id and the same text one stays. A null id counts as the smallest.
    """
    docs, row = number_rows(docs.select(id_col, text_col, *carry), id_col)
    rows = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.struct(
        F.lit(0).alias("_"), *carry).alias("carried")).join(
        text_names(docs, row, text_col, block), "row")
    best = F.max(F.struct("id", "row"))
    groups = rows.groupBy("size", "name").agg(
        best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(splittable(groups), ["size", "name"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), *[f"carried.{c}" for c in carry])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    docs, row = number_rows(docs, id_col)
    names = text_names(docs, row, text_col, block)
    ids = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id")).join(names, "row")
    kept = ids.groupBy("size", "name").agg(F.max(F.struct("id", "row"))["row"].alias(row))
    return docs.join(kept.select(row), row, "left_semi").drop(row)
