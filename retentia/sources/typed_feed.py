"""Give the text columns of account rows declared types, and name the cells that don't fit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.text import PLAIN_NUMBER, strip

FEED_TYPES = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "decimal(10,2)", "TotalCharges": "decimal(10,2)"}
WHOLE_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint")
#: A plain number whose fraction, if any, is zero; the group is the whole number.
WHOLE_NUMBER = r"^([+-]?[0-9]+)(?:\.0+)?\z"


def typed(text: Column, kind: str) -> Column:
    """Stripped text as a value of an SQL type; null if it isn't one.

    Numbers are plain decimal ones: an optional sign, digits, an optional fraction.
    Amounts are rounded half up.  Other types are read as Spark casts them.
    """
    if kind in WHOLE_NUMBER_TYPES:
        return F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, WHOLE_NUMBER, 1).try_cast(kind))
    if kind.startswith("decimal") or kind in ("float", "double"):
        return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(kind))
    return text.try_cast(kind)


def with_types(rows: DataFrame, types: Mapping[str, str] = FEED_TYPES) -> DataFrame:
    """``rows`` with the columns of ``types`` as values of those types, and ``unreadable``.

    Text is trimmed of white space first; what is empty then is null.
    ``unreadable`` lists, in column order, the columns whose text isn't a value of
    their type; these are null, and the row's other cells stay.
    """
    unknown = set(types) - set(rows.columns)
    if unknown:
        raise ValueError(f"no such columns: {', '.join(sorted(unknown))}")
    values = {c: typed(strip(c), kind) for c, kind in types.items()}
    bad = [F.when((strip(c) != "") & values[c].isNull(), F.lit(c)) for c in rows.columns if c in values]
    unreadable = F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>")
    return rows.select(*[values[c].alias(c) if c in values else c for c in rows.columns], unreadable.alias("unreadable"))
