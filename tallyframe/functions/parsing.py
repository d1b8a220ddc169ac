"""Column expressions that turn delimited text into typed fields.

The accepted spellings follow the record formats exactly:

* integers: an optional ``+`` or ``-`` and ASCII digits, within the range of
  the column's type (overflow makes the field invalid);
* doubles: an optional sign, then digits with an optional point and exponent
  (``5.``, ``.5``, ``2.5E1``) and an optional ``f``/``F``/``d``/``D`` suffix,
  or exactly ``NaN`` or ``Infinity``; lower-case ``nan``/``inf``, padding,
  quotes and empty fields are invalid.

A guard regex decides validity and ``try_cast`` does the conversion, so the
work stays inside whole-stage code generation. ``\\z`` anchors the end of
input; ``$`` would also accept a trailing line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Digits are taken once and never given back (``++``), so long runs cost linear time.
DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|([0-9]++(\.[0-9]*+)?+|\.[0-9]++)([eE][+-]?[0-9]++)?+[fFdD]?)\z"
)

TOKENS = "_tokens"
PARSED = "_parsed"


def parse_token(token: Column, type_name: str) -> Column:
    """Typed value of one text field, or null when it is not well formed."""
    if type_name in ("int", "bigint"):
        return F.when(token.rlike(INTEGER_PATTERN), token.try_cast(type_name))
    if type_name == "double":
        return F.when(token.rlike(DOUBLE_PATTERN), token.try_cast("double"))
    if type_name == "string":
        return token
    raise ValueError(f"unsupported field type {type_name}")


def parse_delimited(df: DataFrame, line_col: str, separator: str,
                    fields: list[tuple[str, str]], keep: list[str],
                    extra_checks: dict[str, Column] | None = None) -> DataFrame:
    """Split ``line_col`` at every ``separator`` and type the leading fields.

    Returns ``keep`` columns, the typed ``fields`` and a boolean ``_valid``
    that is true when every field parsed (and every ``extra_checks``
    predicate, written over the typed field names, holds). Fields past the
    last one are ignored; a line with too few fields is invalid.

    The token array and the typed struct are each produced by a one-row
    ``inline``/``explode``. The optimizer cannot push a filter on their
    output below the generator, so each line is split once and each field
    parsed once, instead of once per predicate that refers to it.
    """
    pattern = "\\" + separator if separator in ".|+*?^$()[]{}\\" else separator
    tokens = df.select(
        *[F.col(c) for c in keep], F.col(line_col),
        F.explode(F.array(F.split(F.col(line_col), pattern, -1))).alias(TOKENS))
    typed = [parse_token(F.get(F.col(TOKENS), i), t).alias(n)
             for i, (n, t) in enumerate(fields)]
    present = [F.get(F.col(TOKENS), i).isNotNull() for i in range(len(fields))]
    parsed = tokens.select(
        *[F.col(c) for c in keep], F.col(line_col),
        F.inline(F.array(F.struct(*typed, *[p.alias(f"_present{i}") for i, p in enumerate(present)]))))
    checks = [F.col(n).isNotNull() for n, t in fields if t != "string"]
    checks += [F.col(f"_present{i}") for i in range(len(fields))]
    checks += list((extra_checks or {}).values())
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return parsed.select(
        *[F.col(c) for c in keep], F.col(line_col),
        *[F.col(n) for n, _ in fields],
        F.coalesce(valid, F.lit(False)).alias("_valid"))
