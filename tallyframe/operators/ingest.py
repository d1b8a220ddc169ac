"""Ingest: typed readings and name records out of raw text lines.

Each record format has four modes that share one parse:

* lenient  – malformed lines are dropped whole (the default);
* rejected – only the dropped lines, for a quarantine table;
* strict   – the job fails on the first malformed line it meets, with the
  message ``Invalid argument: <line>``;
* flagged  – every line, with a boolean ``_valid``, to count good and bad lines in one pass.

All modes work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_delimited
from tallyframe.schemas import NAME_COLUMNS, NAME_FIELDS, READING_COLUMNS, READING_FIELDS

# The only genders a name record may carry.
NAME_GENDERS = ["M", "F"]


def _fail_on_invalid(parsed: DataFrame, line_col: str) -> DataFrame:
    # The check sits in a filter: in a projection, a count() would prune it.
    return parsed.where(
        F.when(F.col("_valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("Invalid argument: "),
                                   F.coalesce(F.col(line_col), F.lit("null"))))))


def _finish(parsed: DataFrame, keep: list[str], columns: list[str], line_col: str,
            mode: str) -> DataFrame:
    if mode == "lenient":
        return parsed.where(F.col("_valid")).select(*keep, *columns)
    if mode == "strict":
        return _fail_on_invalid(parsed, line_col).select(*keep, *columns)
    if mode == "rejected":
        return parsed.where(~F.col("_valid")).select(*keep, line_col)
    if mode == "flagged":
        return parsed.select(*keep, line_col, *columns, "_valid")
    raise ValueError(f"unknown mode {mode!r}")


def parse_readings(lines: DataFrame, separator: str = " ", line_col: str = "line",
                   keep: list[str] | None = None, mode: str = "lenient") -> DataFrame:
    """Typed 19-field sensor readings from delimited lines.

    ``separator`` is a single space for log files and a comma for the feed
    and for exported CSV. ``keep`` names columns of ``lines`` carried
    through (for example ``path`` and ``line_number``).
    """
    keep = list(keep or [])
    parsed = parse_delimited(lines, line_col, separator, READING_FIELDS, keep)
    return _finish(parsed, keep, READING_COLUMNS, line_col, mode)


def name_gender_check() -> dict[str, Column]:
    return {"gender": F.col("gender").isin(*NAME_GENDERS)}


def parse_name_records(lines: DataFrame, line_col: str = "line",
                       keep: list[str] | None = None, mode: str = "lenient") -> DataFrame:
    """Typed name records (id, name, year, gender, state, births).

    Lines are split at every comma; quotes are ordinary characters. id, year
    and births must be 32-bit integers, the gender exactly ``M`` or ``F``;
    name and state are kept verbatim. Header lines fail the gender rule.
    """
    keep = list(keep or [])
    parsed = parse_delimited(lines, line_col, ",", NAME_FIELDS, keep,
                             extra_checks=name_gender_check())
    return _finish(parsed, keep, NAME_COLUMNS, line_col, mode)
