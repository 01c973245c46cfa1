"""Helpers for document tables that prevent collisions between input columns and columns added by an operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import require_columns
from tillcast.operators.lookup import filter_by_keys


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the required ``doc_id`` and ``text`` columns, cast to long and string."""
    require_columns(documents, ("doc_id", "text"), "the documents")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, present: bool = True
) -> DataFrame:
    """Semi-join the documents with ``ids`` on ``doc_id``, or anti-join if ``present=False``, preserving all columns.

    The texts are shuffled only if the measured size of ``ids`` is too large to broadcast.
    """
    wrapped = documents.select("doc_id", F.struct("*").alias("row"))
    return filter_by_keys(
        wrapped, ids.select("doc_id").dropna().distinct(), present
    ).select("row.*")
