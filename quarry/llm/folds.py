"""The split of labelled documents into learned and held-out ones, by a checksum of the doc_id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from; a NULL doc_id is not held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def learnable(doc_id: Column) -> Column:
    """True for documents that models may learn from; a NULL doc_id has no fold and is not learned from."""
    return doc_id.isNotNull() & ~held_out(doc_id)
