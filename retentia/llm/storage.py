"""Tables that an operator writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retentia.session import shared_scratch

# The ASCII white space that separates words: \x20 and \x09-\x0D.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage at a table that every executor can reach, so a lost
    executor costs a re-read and not a recomputation, and several later steps
    share one computation.
    """
    path = shared_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
