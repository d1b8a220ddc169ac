"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times. Walking
through the source's documents, the expected copies add up; with one random
offset, a document is emitted once for every whole number the sum passes. The
walk goes from long to short documents, so the words taken differ from the
target by about one document at most.

A source's documents are expected equally often, so the running sum follows
from a document's position. No task numbers a whole source: documents fall into
small groups by length and hash, each group is numbered on its own, and the
number of documents in the groups before it is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import WORD, number_rows, saved
from tallyframe.operators.readings import with_positions

TOGETHER = 10_000  # most documents, on average, that one task numbers as a group


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to rows ``(source, source_size)``: ``share`` times all sizes, split by weight.

    ``weights`` repeat over the sources in code point order, a null one last. No
    source gets over ``most`` times its size; what a full source cannot take is
    shared among the others by weight. A source is full if ``unit`` times its
    weight is too much for it. Full sources raise the unit for the others, which
    may fill more of them, so the unit is found in a few counts over the table.
    """
    numbered = with_positions(sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"])
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    weight = F.element_at(cycle, (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = saved(numbered.withColumn("weight", weight))
    limit, part = most * F.col("source_size"), F.col("weight")
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    unit, before = 0.0, None
    while unit != before:
        full = F.lit(unit) * part > limit
        taken, open_ = weighted.agg(F.sum(F.when(full, F.col("source_size"))),
                                    F.sum(F.when(~full, part))).first()
        if not open_:
            break
        unit, before = (total - most * (taken or 0)) / open_, unit
    return weighted.select("source", "source_size", F.least(F.lit(unit) * part, limit).alias("target"))


def _plan(docs: DataFrame, row: str, source_col: str, text_col: str,
          weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """Rows ``(row, size, source_size, target, copies)``."""
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select(F.col(row).alias("row"), F.col(source_col).alias("source"),
                              words.alias("size")))
    # More documents fall into more parts, so that even equally long ones are never too many.
    parts = sizes.count() // TOGETHER + 1
    placed = _positions(sizes.withColumn("part", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts))), seed)
    known = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                           weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1_000_003)) + 0.5) / 1_000_003

    def passed(position: Column) -> Column:
        return F.floor(position * rate + offset)

    return placed.alias("p").join(
        known.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))).select(
        "row", "size", "source_size", "target",
        (passed(F.col("position")) - passed(F.col("position") - 1)).alias("copies"))


def _positions(sizes: DataFrame, seed: int) -> DataFrame:
    """Number the documents of each source from 1, longest first."""
    def earlier(window: Window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0))

    parts = sizes.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    lengths = parts.groupBy("source", "size").agg(F.sum("n").alias("n")).select(
        "source", "size",
        earlier(Window.partitionBy("source").orderBy(F.desc("size"))).alias("longer"))
    parts = parts.select(
        "source", "size", "part",
        earlier(Window.partitionBy("source", "size").orderBy("part")).alias("same"))

    def at(left: str, right: str, *columns: str) -> Column:
        same = F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
        for column in columns:
            same &= F.col(f"{left}.{column}") == F.col(f"{right}.{column}")
        return same

    starts = parts.alias("a").join(lengths.alias("b"), at("a", "b", "size")).select(
        "a.source", "a.size", "a.part", (F.col("longer") + F.col("same")).alias("start"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part")
                               .orderBy(F.xxhash64("row", F.lit(seed)), "row"))
    return sizes.withColumn("rank", rank).alias("r").join(
        starts.alias("g"), at("r", "g", "size", "part")).select(
        "row", "r.source", "r.size", (F.col("start") + F.col("rank")).alias("position"))


def sampled_copies(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text", weights: tuple[float, ...] = (3, 1, 2),
                   share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per document: ``(id, size, source_size, target, copies)``.

    ``size`` is the text's number of words, 0 for null or empty. ``weights``
    repeat over the sources in code point order, a null source last; together
    the sources get ``share`` times all words, each at most ``most`` times its
    own. ``copies`` is how often the mix takes the document, at most ``most``
    rounded up. There may be as many sources as documents. The same
    rows and seed give the same copies, however the rows are stored.
    """
    docs, row = number_rows(docs.select(id_col, source_col, text_col), id_col)
    plan = _plan(docs, row, source_col, text_col, weights, share, most, seed)
    ids = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    return ids.join(plan, "row").select(F.col("id").alias(id_col), "size", "source_size",
                                        "target", "copies")


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
        text_col: str = "text", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as sampled."""
    docs, row = number_rows(docs, id_col)
    plan = _plan(docs, row, source_col, text_col, weights, share, most, seed)
    names = [F.col(f"`{c}`") for c in docs.columns if c != row]
    taken = plan.where("copies > 0").select(F.col("row").alias(row), "copies")
    return docs.select(F.struct(*names).alias("kept"), row).join(taken, row).select(
        "kept", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("kept.*")
