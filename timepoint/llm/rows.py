"""Helpers for keying input rows and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.operators.joins import Lookup

_MAX_ID = 2**63 - 1

DOCUMENT_KEY_TYPE = "struct<id: bigint, hash: bigint>"


def document_key() -> Column:
    """Build a document key from ``doc_id`` and ``text``, allowing null or duplicate ids.

    Keys sort by id, nulls last. Rows that match on both columns share a key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    key = F.struct(
        F.coalesce(doc_id, F.lit(_MAX_ID)), F.xxhash64(doc_id.isNull(), "text")
    )
    return key.cast(DOCUMENT_KEY_TYPE)


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of a string or binary value, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def pack_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(packed: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore packed rows, adding ``columns`` or replacing those of the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack documents and left-join ``results``, which has one row per ``doc`` key.

    The texts are shuffled only if the measured size of ``results`` is too large to broadcast.
    """
    return Lookup(results, ["doc"]).join(pack_rows(docs, doc=document_key()), "left")


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without letting filter pushdown re-evaluate it."""
    return F.inline(F.array(struct))
