"""Column expressions that read messy export text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push no work into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: blank, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits, optional fraction.  Currency
# signs, thousands separators, exponents and words do not qualify.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def strip(col: Column | str) -> Column:
    """Remove surrounding white space, carriage returns included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """Non-null text that is empty after stripping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (strip(c) == "")


def is_plain_number(col: Column | str) -> Column:
    """True when the stripped text is a plain decimal number (null stays false)."""
    return F.coalesce(strip(col).rlike(PLAIN_NUMBER), F.lit(False))


def canonical_label(col: Column | str, domain: list[str], aliases: dict[str, str] | None = None) -> Column:
    """Match stripped text to a domain value ignoring case; anything else is null.

    ``aliases`` maps further lower-case spellings to a domain value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return known_label(c, F.create_map(*[F.lit(x) for pair in spellings(domain, aliases).items() for x in pair]))


def spellings(domain: list[str], aliases: dict[str, str] | None = None) -> dict[str, str]:
    """Domain value of each text that is matched as it stands or in lower case."""
    return {v: v for v in domain} | {v.lower(): v for v in domain} | {k.lower(): v for k, v in (aliases or {}).items()}


def known_label(label: Column, known: Column) -> Column:
    """What the map ``known`` holds for a label's spelling, else null."""
    # Already canonical is the common case and needs no string work.
    return F.coalesce(F.try_element_at(known, label), F.try_element_at(known, F.lower(strip(label))))


def parse_decimal(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Stripped text as a decimal when it is a plain number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    target = f"decimal({precision},{scale})"
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(target)).when(is_plain_number(c), strip(c).try_cast(target))


def parse_whole_number(col: Column | str) -> Column:
    """Stripped text as an int when it is a plain number with no fraction (12.0 is 12)."""
    c = F.col(col) if isinstance(col, str) else col
    value = strip(c).try_cast("decimal(38,10)")
    digits_only = c.rlike(r"^[0-9]{1,9}\z")  # the common case: a plain count of months
    return F.when(digits_only, c.try_cast("int")).when(is_plain_number(c) & (value == F.floor(value)), value.try_cast("int"))
