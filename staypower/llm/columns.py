"""Column expressions shared by the corpus operators."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, xxhash64


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same `doc_id` but different text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from fitted values via JSON, avoiding the per-element JVM calls made by `lit`."""
    return from_json(lit(json.dumps(value)), data_type)
