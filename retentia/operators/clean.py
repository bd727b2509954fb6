"""From raw account exports to one clean, typed row per account.

An account is exported many times (once per state), so the current state is
the latest export: the greatest (extracted_at, loaded_at).  It is found with
one grouped aggregation that stays correct under skew and lets Catalyst
prune every column a report does not use: each column is ``max_by`` the
ordering struct, which picks the same row for every column, the map side
combines an account's exports before the shuffle (an account exported
millions of times reaches the shuffle as one row per map task), and unused
columns are dropped from the plan, so the scan reads only what the report
needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.bands import tenure_band
from retentia.functions.text import canonical_label, is_blank, known_label, parse_decimal, parse_whole_number, spellings, strip
from retentia.schema import CLEAN_COLUMNS, DOMAINS, KEY, LABEL_COLUMNS, MONEY, NUMERIC_TEXT_COLUMNS, RAW_COLUMNS

# Stored spellings of the senior flag besides its clean Yes/No labels.
SENIOR_ALIASES = {"1": "Yes", "0": "No"}
# What tells an account's exports apart in time.
ORDER = ["extracted_at", "loaded_at"]
# Enough for the values of any label column.
LABEL_BITS = 3


def latest_state(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order_cols``.

    One aggregation: every column is ``max_by`` the ordering struct, so
    the map side combines each key's rows before the shuffle (a key holding a
    third of the table still ships one row per map task), and columns a
    caller never reads are pruned from the aggregate and the scan.  In the
    struct a null time orders below any time, as ``max`` would skip it.

    Rows tied on every ordering column must be copies (the export promises
    it), so whichever of them ``max_by`` meets first gives the same values.
    Output columns: key, then the other columns in input order.
    """
    rank = F.struct(*[F.col(c) for c in order_cols])
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max_by(F.col(c), rank).alias(c) for c in others]).select(key, *others)


def latest_row(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """``latest_state`` for callers that read every column.

    One ``max_by`` carries the whole row, so the ordering columns go through
    the shuffle once and not once for each column; nothing can be pruned.
    The rows are sorted as they are given: an aggregation sorts its input
    anyway, but would sort the columns that ``df`` is computed from.
    """
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_row")
    return df.sortWithinPartitions(key).groupBy(key).agg(latest).select(key, *[F.col("_row")[c].alias(c) for c in others])


def clean_columns(df: DataFrame) -> list[Column]:
    """Typed, canonical versions of the 21 raw text columns (in table order)."""
    out = []
    for c in RAW_COLUMNS:
        if c == KEY:
            out.append(strip(c).alias(c))
        elif c == "SeniorCitizen":
            out.append(canonical_label(c, DOMAINS[c], SENIOR_ALIASES).alias(c))
        elif c == "tenure":
            out.append(parse_whole_number(c).alias(c))
        elif c == "MonthlyCharges":
            out.append(parse_decimal(c).alias(c))
        elif c == "TotalCharges":
            out.append(F.when(is_blank(c), F.lit(0).cast(MONEY)).otherwise(parse_decimal(c)).alias(c))
        else:
            out.append(canonical_label(c, DOMAINS[c]).alias(c))
    return out


def standardize(df: DataFrame, keep: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Apply the cleaning rules to raw text rows and add the derived columns.

    tenure_band: closed month ranges, else 'Unknown'; Churn_Binary: 1 for
    Yes, 0 for No, else null.
    """
    return with_derived(df.select(*clean_columns(df), *[F.col(c) for c in keep]), keep)


def with_derived(typed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Clean columns with tenure_band and Churn_Binary, which follow from them."""
    return typed.select(
        *[F.col(c) for c in RAW_COLUMNS],
        tenure_band("tenure").alias("tenure_band"),
        F.when(F.col("Churn") == "Yes", F.lit(1)).when(F.col("Churn") == "No", F.lit(0)).cast("int").alias("Churn_Binary"),
        *[F.col(c) for c in keep],
    )


def compact(df: DataFrame, keep: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Raw text rows cleaned like ``standardize``, with all labels in one number.

    Rows that are sorted or shuffled whole take a fraction of the memory this way;
    ``expand`` gives them their columns back.
    """
    codes = []
    for i, c in enumerate(LABEL_COLUMNS):
        known = spellings(DOMAINS[c], SENIOR_ALIASES if c == "SeniorCitizen" else None)
        pairs = [(text, (DOMAINS[c].index(value) + 1) << (LABEL_BITS * i)) for text, value in known.items()]
        codes.append(F.create_map(*[x for text, code in pairs for x in (F.lit(text), F.lit(code).cast("long"))]))
    # One expression over all labels: written out for each, the code of a row gets too long for the JVM to compile.
    found = F.zip_with(F.array(*LABEL_COLUMNS), F.array(*codes), known_label)
    labels = F.aggregate(found, F.lit(0).cast("long"), lambda all_, code: all_.bitwiseOR(F.coalesce(code, F.lit(0).cast("long"))))
    numbers = [column.alias(c) for c, column in zip(RAW_COLUMNS, clean_columns(df)) if c in NUMERIC_TEXT_COLUMNS]
    return df.select(strip(KEY).alias(KEY), labels.alias("labels"), *numbers, *keep)


def packed_labels() -> Column:
    """The number that ``compact`` makes of all labels, from labels that are clean already."""
    places = [F.array_position(F.array(*map(F.lit, DOMAINS[c])), F.col(c)) for c in LABEL_COLUMNS]
    codes = [F.shiftleft(F.coalesce(place, F.lit(0).cast("long")), LABEL_BITS * i) for i, place in enumerate(places)]
    return reduce(Column.bitwiseOR, codes)


def expand(rows: DataFrame, keep: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """The columns of ``standardize`` from those of ``compact``."""

    def label(c: str) -> Column:
        code = F.shiftright("labels", LABEL_BITS * LABEL_COLUMNS.index(c)).bitwiseAND(F.lit((1 << LABEL_BITS) - 1))
        return F.get(F.array(*map(F.lit, DOMAINS[c])), code.cast("int") - 1).alias(c)  # 0 is no label

    return with_derived(rows.select(*[label(c) if c in LABEL_COLUMNS else F.col(c) for c in RAW_COLUMNS], *keep), keep)


def clean_accounts(extract: DataFrame, whole: bool = False) -> DataFrame:
    """Current clean state of every account of a raw extract.

    ``whole`` says that all columns will be read, which a narrower shuffle
    serves; a report that reads a few does better without it.

    The key is the customerID without surrounding white space; the state is
    the export with the latest extracted_at, then the latest loaded_at.
    """
    if whole:
        return expand(latest_row(compact(extract, ORDER), KEY, ORDER)).select(*CLEAN_COLUMNS)
    keyed = extract.select(
        strip(KEY).alias(KEY),
        *[F.col(c) for c in RAW_COLUMNS if c != KEY],
        "extracted_at",
        "loaded_at",
    )
    return standardize(latest_state(keyed, KEY, ORDER)).select(*CLEAN_COLUMNS)
