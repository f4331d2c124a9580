"""Rows that keep all their columns while an operator works on a few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(doc, id, text_mark): each row as a struct, its doc_id and a hash of its text.

    Rows are found again by id and hash, which works without unique ids and
    without writing the texts anywhere.  Rows that agree in both are copies; the
    hash is long enough for that even where no row has an id.
    """
    mark = F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), mark.alias("text_mark"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Whether two keyed rows are the same document, or copies of one."""
    return a.id.eqNullSafe(b.id) & (a.text_mark == b.text_mark)
