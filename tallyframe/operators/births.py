"""Birth-name statistics over typed name records.

Every operator takes the records produced by
:func:`tallyframe.operators.ingest.parse_name_records` (columns ``name``,
``year``, ``gender``, ``state``, ``births``). Each record is already a count,
so popularity is ``sum(births)``, never ``count(*)``. Sums are 64-bit.
Names and states compare as exact strings; ties are broken by the key in
ascending code-point order (Spark compares strings by their UTF-8 bytes,
which is the same order).

All aggregations are hash aggregates with a map-side partial step, so a
name or state holding a large share of the rows is combined inside each
task before the shuffle and does not overload one reducer. Top-k results
use ``orderBy(...).limit(k)``, which plans as ``TakeOrderedAndProject``:
each task keeps its own k best and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import nfc
from tallyframe.operators.readings import with_positions


def births_col() -> Column:
    """Births as a 64-bit value, so sums never wrap."""
    return F.col("births").cast("bigint")


def births_by_key(records: DataFrame, *keys: str) -> DataFrame:
    """Total births per key combination (partial + final hash aggregate)."""
    return records.groupBy(*keys).agg(F.sum(births_col()).alias("births"))


def births_by_name(records: DataFrame) -> DataFrame:
    return births_by_key(records, "name")


def births_by_state(records: DataFrame) -> DataFrame:
    return births_by_key(records, "state")


def births_by_year(records: DataFrame) -> DataFrame:
    """Births per year, ascending; years without records are absent."""
    return births_by_key(records, "year").orderBy("year")


def filter_gender(records: DataFrame, gender: str) -> DataFrame:
    return records.where(F.col("gender") == gender)


def filter_name(records: DataFrame, name: str) -> DataFrame:
    return records.where(F.col("name") == name)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    # limit(k) after orderBy is a distributed top-k; the rank is then
    # assigned over at most k rows.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_names(records: DataFrame, gender: str = "F", k: int = 10) -> DataFrame:
    """The k names of one gender with the largest totals; rank 1 is largest."""
    totals = births_by_name(filter_gender(records, gender))
    return _ranked(totals, [F.desc("births"), F.asc("name")], k).select("rank", "name", "births")


def least_popular_name(records: DataFrame, gender: str = "M") -> DataFrame:
    """The single name of one gender with the smallest total (arg-min)."""
    totals = births_by_name(filter_gender(records, gender))
    return totals.orderBy(F.asc("births"), F.asc("name")).limit(1).select("name", "births")


def top_state(records: DataFrame, year: int | None = None) -> DataFrame:
    """The state with the largest total; over all years unless ``year`` is given."""
    scoped = records if year is None else records.where(F.col("year") == year)
    return (births_by_state(scoped).orderBy(F.desc("births"), F.asc("state"))
            .limit(1).select("state", "births"))


def total_births(records: DataFrame) -> DataFrame:
    return records.agg(F.coalesce(F.sum(births_col()), F.lit(0).cast("bigint")).alias("total_births"))


def distinct_names(records: DataFrame) -> DataFrame:
    return records.agg(F.count_distinct("name").alias("num_names"))


def distinct_states(records: DataFrame) -> DataFrame:
    return records.agg(F.count_distinct("state").alias("num_states"))


def exact_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two decimals, halves away from zero.

    Computed on integers so the rounding sees the exact fraction rather than
    a binary approximation: |r| = floor((20000 * |part| + |whole|) / (2 * |whole|)).
    Null when ``whole`` is 0. Arithmetic is in decimal(38, 0), so it cannot
    overflow for 64-bit inputs.
    """
    p = F.abs(part).cast("decimal(38,0)")
    w = F.abs(whole).cast("decimal(38,0)")
    hundredths = F.call_function("div", p * 20000 + w, F.nullif(w * 2, F.lit(0)))
    sign = F.signum(part) * F.signum(whole)
    return F.when(whole != 0, (sign * hundredths).cast("double") / F.lit(100.0))


def name_share_by_year(records: DataFrame, name: str = "Lucy") -> DataFrame:
    """Per year with the name: its births, all births, and the rounded percent.

    One scan and one aggregate: both sums are taken per year in the same
    hash aggregate (no self-join), then years without the name are dropped.
    """
    per_year = records.groupBy("year").agg(
        F.sum(F.when(F.col("name") == name, births_col())).alias("name_births"),
        F.count(F.when(F.col("name") == name, 1)).alias("_name_records"),
        F.sum(births_col()).alias("total_births"))
    return (per_year.where(F.col("_name_records") > 0)
            .select("year", "name_births", "total_births",
                    exact_percent(F.col("name_births"), F.col("total_births")).alias("percent"))
            .orderBy("year"))


def name_history(records: DataFrame, name: str) -> DataFrame:
    """Yearly births and record counts of one exact name, per gender."""
    return (filter_name(records, name).groupBy("year", "gender")
            .agg(F.sum(births_col()).alias("births"), F.count(F.lit(1)).alias("records")))


def births_by_gender_year(records: DataFrame) -> DataFrame:
    """Births and distinct names per (year, gender).

    The distinct count is a two-level aggregate: first (year, gender, name),
    then (year, gender), so no group ever holds a set of names in memory.
    """
    per_name = records.groupBy("year", "gender", "name").agg(F.sum(births_col()).alias("b"))
    return per_name.groupBy("year", "gender").agg(
        F.sum("b").alias("births"), F.count(F.lit(1)).alias("names"))


def _name_totals_per(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys, "name").agg(F.sum(births_col()).alias("births"))


def top_names_per(records: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k most popular names within each combination of ``keys``.

    Totals are reduced to one row per (keys, name) first; the ranking window
    then sees at most the number of distinct names per group.
    """
    totals = _name_totals_per(records, *keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("births"), F.asc("name"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "name", "births")


def top_names_per_year(records: DataFrame, k: int = 10) -> DataFrame:
    return top_names_per(records, ["year", "gender"], k)


def top_names_per_state(records: DataFrame, k: int = 5) -> DataFrame:
    return top_names_per(records, ["state", "gender"], k)


def name_rank_by_year(records: DataFrame) -> DataFrame:
    """Every name's rank within its year and gender (ties share a rank)."""
    totals = _name_totals_per(records, "year", "gender")
    w = Window.partitionBy("year", "gender").orderBy(F.desc("births"))
    return totals.select("year", "gender", "name", "births",
                         F.rank().over(w).cast("int").alias("rank"))


def name_year_over_year_change(records: DataFrame) -> DataFrame:
    """Births of each (name, gender, year) next to those of the calendar year before.

    The previous year is found with an equi-join on ``year - 1`` rather than
    a window ``lag``, so a missing year yields null and no group has to be
    held in order.
    """
    totals = _name_totals_per(records, "year", "gender")
    # The largest year has no next one; null joins nothing.
    following = (F.col("year").cast("bigint") + 1).try_cast("int")
    prev = totals.select("name", "gender", following.alias("year"),
                         F.col("births").alias("prev_births"))
    return (totals.join(prev, ["name", "gender", "year"], "left")
            .select("name", "gender", "year", "births", "prev_births",
                    (F.col("births") - F.col("prev_births")).alias("births_change")))


def name_peak_year(records: DataFrame) -> DataFrame:
    """Peak year (earliest on ties), peak births, lifetime total, first and last year."""
    yearly = _name_totals_per(records, "year", "gender")
    return yearly.groupBy("name", "gender").agg(
        F.max(F.struct(F.col("births"), (-F.col("year").cast("bigint")).alias("neg_year"))).alias("peak"),
        F.sum("births").alias("total_births"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ).select("name", "gender", (-F.col("peak.neg_year")).cast("int").alias("peak_year"),
             F.col("peak.births").alias("peak_births"), "total_births",
             "first_year", "last_year")


def new_names_by_year(records: DataFrame) -> DataFrame:
    """How many names debut in each year, and their births that year."""
    per_name_year = records.groupBy("name", "year").agg(F.sum(births_col()).alias("b"))
    debut = per_name_year.groupBy("name").agg(F.min("year").alias("year"))
    return (per_name_year.join(debut, ["name", "year"], "inner")
            .groupBy("year").agg(F.count(F.lit(1)).alias("new_names"),
                                 F.sum("b").alias("new_name_births")))


def unisex_names(records: DataFrame) -> DataFrame:
    """Names with positive totals for both genders, with the female share."""
    per = records.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("gender") == "F", births_col())), F.lit(0).cast("bigint")).alias("female_births"),
        F.coalesce(F.sum(F.when(F.col("gender") == "M", births_col())), F.lit(0).cast("bigint")).alias("male_births"))
    both = per.where((F.col("female_births") > 0) & (F.col("male_births") > 0))
    return both.select("name", "female_births", "male_births",
                       (F.col("female_births") / (F.col("female_births") + F.col("male_births")))
                       .alias("female_share"))


def births_rollup_state_year(records: DataFrame) -> DataFrame:
    """Births per (state, year), per state and overall, as one rollup."""
    return records.rollup("state", "year").agg(F.sum(births_col()).alias("births"))


def births_gender_pivot(records: DataFrame) -> DataFrame:
    """Per (state, year): female and male births side by side, and their sum.

    A pivot over a fixed value list is a single aggregate with conditional
    sums; listing the values avoids the extra job that discovers them.
    """
    piv = records.groupBy("state", "year").pivot("gender", ["F", "M"]).agg(F.sum(births_col()))
    f = F.coalesce(F.col("F"), F.lit(0).cast("bigint"))
    m = F.coalesce(F.col("M"), F.lit(0).cast("bigint"))
    return piv.select("state", "year", f.alias("female_births"), m.alias("male_births"),
                      (f + m).alias("total_births"))


def state_share_by_year(records: DataFrame) -> DataFrame:
    """Each state's births in a year as a percentage of the year's births.

    The per-year total is a window over the (year, state) totals, whose size
    is bounded by the number of states.
    """
    per = births_by_key(records, "year", "state")
    year_births = F.sum("births").over(Window.partitionBy("year"))
    return per.select("year", "state", "births", year_births.alias("year_births")).select(
        "year", "state", "births", "year_births",
        F.when(F.col("year_births") != 0,
               F.lit(100.0) * F.col("births") / F.col("year_births")).alias("share_percent"))


def state_name_similarity(records: DataFrame) -> DataFrame:
    """Cosine similarity of every two states' births per (name, gender).

    Names meet in an equi-join of the per-state totals, so a name gives at most
    one row for each pair of states that use it. States are few; pairs without a
    common name are added from the list of states. A state whose totals are all
    zero has no direction and no rows.
    """
    totals = records.groupBy("state", "name", "gender").agg(F.sum(births_col()).cast("double").alias("b"))
    lengths = totals.groupBy("state").agg(F.sqrt(F.sum(F.col("b") * F.col("b"))).alias("length")).where(
        "length > 0")
    a, b = (totals.select(F.col("state").alias(f"state_{side}"), "name", "gender",
                          F.col("b").alias(f"births_{side}")) for side in "ab")
    shared = a.join(b, ["name", "gender"]).where("state_a < state_b").groupBy("state_a", "state_b").agg(
        F.sum(F.col("births_a") * F.col("births_b")).alias("dot"), F.count(F.lit(1)).alias("shared"))
    la, lb = (lengths.select(F.col("state").alias(f"state_{side}"), F.col("length").alias(f"length_{side}"))
              for side in "ab")
    return la.join(lb, F.col("state_a") < F.col("state_b")).join(
        shared, ["state_a", "state_b"], "left").select(
        "state_a", "state_b",
        (F.coalesce("dot", F.lit(0.0)) / (F.col("length_a") * F.col("length_b"))).alias("similarity"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_names"))


def distinct_names_by_state(records: DataFrame) -> DataFrame:
    """Distinct names and births per state (two-level aggregate)."""
    per = records.groupBy("state", "name").agg(F.sum(births_col()).alias("b"))
    return per.groupBy("state").agg(F.count(F.lit(1)).alias("names"), F.sum("b").alias("births"))


def name_top10_streaks(records: DataFrame, k: int = 10) -> DataFrame:
    """Runs of consecutive years a name stayed in its gender's top k.

    Runs are "gaps and islands": within a run ``year - row_number`` is
    constant. The window is per (name, gender) over at most one row per
    year of the top-k lists, which is small by construction.
    """
    top = top_names_per_year(records, k)
    w = Window.partitionBy("name", "gender").orderBy("year")
    islands = top.withColumn("_island", F.col("year").cast("bigint") - F.row_number().over(w))
    return islands.groupBy("name", "gender", "_island").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min("rank").alias("best_rank"),
    ).select("name", "gender", "first_year", "last_year",
             (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years"),
             "best_rank")


def conflicting_record_ids(records: DataFrame) -> DataFrame:
    """Ids carried by two or more different records (repeats of one record do not count)."""
    versions = records.groupBy("id", "name", "year", "gender", "state", "births").agg(
        F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"),
                                       F.sum("n").alias("records"))
            .where(F.col("versions") >= 2))


def name_case_variants(records: DataFrame) -> DataFrame:
    """Names spelled several ways that agree after normalization.

    The canonical form is Unicode NFC, then trimming of U+0020 at both ends,
    then full lower case (``lower`` in Spark is locale-independent). Totals
    are reduced per exact name first, so the grouping by canonical form sees
    one row per spelling.
    """
    per_name = records.groupBy("name").agg(F.sum(births_col()).alias("b"))
    canonical = F.lower(F.btrim(nfc(F.col("name")), F.lit(" ")))
    grouped = per_name.withColumn("canonical", canonical).groupBy("canonical").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("b").alias("births"),
        F.array_sort(F.collect_list("name")).alias("spellings"))
    return grouped.where(F.col("variants") >= 2).select("canonical", "variants", "births", "spellings")


def likely_misspelled_names(records: DataFrame) -> DataFrame:
    """For each name, the most popular name one letter away that is more popular.

    One letter away means one code point inserted, deleted or replaced; ties go
    to the first name in code-point order. Every name is cut down by each of its
    letters in turn. Names that differ in one letter leave the same rest at the
    same place, where only the most popular one matters; a name with one letter
    more leaves the other name itself. So names meet by equal strings, and
    never all with all. Digests stand for the strings, and places in the order
    of popularity for the names, so rows stay short however long a name is.
    """
    totals = records.groupBy("name").agg(F.sum(births_col()).alias("births"))
    names = with_positions(totals.withColumn("down", -F.col("births")), ["down", "name"])
    whole = names.select("position", "births", _digest(F.col("name")).alias("rest"))
    cut = (names.where("name <> ''")
           .select("position", "births", "name",
                   F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at"))
           .select("position", "births", "at", _digest(F.concat(
               F.expr("left(name, at - 1)"), F.expr("substring(name, at + 1)"))).alias("rest")))
    replaced = cut.select("position", "births", F.min(F.struct("position", "births")).over(
        Window.partitionBy("at", "rest")).alias("other"))
    pairs = cut.alias("a").join(whole.alias("b"), "rest")

    def seen_from(one: str, other: str) -> DataFrame:
        return pairs.select(f"{one}.position", f"{one}.births", F.struct(
            f"{other}.position", f"{other}.births").alias("other"))

    found = (replaced.union(seen_from("a", "b")).union(seen_from("b", "a"))
             .where(F.col("other.births") > F.col("births"))
             .groupBy("position", "births").agg(F.min("other").alias("other"))
             .select("position", "births", F.col("other.position").alias("other"),
                     F.col("other.births").alias("suggestion_births")))
    suggestions = names.select(F.col("position").alias("other"), F.col("name").alias("suggestion"))
    return (found.join(names.select("position", "name"), "position").join(suggestions, "other")
            .select("name", "births", "suggestion", "suggestion_births"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def duplicate_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_no") -> DataFrame:
    """Line texts that occur on two or more rows, with their first position."""
    return (lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("copies"),
                                        F.min(id_col).alias(f"first_{id_col}"))
            .where(F.col("copies") >= 2))
