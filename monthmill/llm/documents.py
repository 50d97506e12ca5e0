"""Helpers for keying and filtering documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from monthmill.operators.skew import join_lookup

# Broadcast decision tables of up to this many rows (under 80 MB) to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 400_000

# Duplicates of a row are numbered or expanded in chunks of this size.
COPIES_PER_CHUNK = 256

# Parquet options for multi-megabyte rows. Small row groups limit reader memory usage.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def document_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and text hash, equal only for duplicates."""
    return struct("doc_id", xxhash64(F.col("text").cast("string")).alias("text_hash"))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return zeroifnull(octet_length("text")).cast("long")


def total_text_bytes(docs: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 byte length of all texts, plus ``per_row`` bytes per document."""
    return docs.agg(F.sum(text_bytes() + per_row)).first()[0] or 0


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join documents on ``key`` to materialized ``decisions``, whose ``key`` column must be unique.

    Document columns are nested in a ``row`` struct to avoid name collisions. Duplicates do not skew
    the join: copies of a text have different keys, and heavily duplicated rows are salted.
    """
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    if decisions.count() <= MAX_BROADCAST_ROWS:
        return keyed.join(broadcast(decisions), "key", how)
    return join_lookup(keyed, decisions, "key", member=spark_partition_id(), how=how)


def expand_counts(df: DataFrame, key: Column | str) -> DataFrame:
    """Replicate each row ``count`` times, with a zero-based ``copy`` index.

    Counts must be positive. Chunks of copies are first repartitioned by ``key`` and chunk start,
    so a very large count is spread across many tasks.
    """
    chunk_starts = explode(sequence(lit(0), F.col("count") - 1, lit(COPIES_PER_CHUNK)))
    chunks = df.withColumn("copy", chunk_starts).repartition(key, "copy")
    chunk_end = least(F.col("copy") + COPIES_PER_CHUNK, "count") - 1
    return chunks.withColumn("copy", explode(sequence("copy", chunk_end))).drop("count")


def unpack_row(df: DataFrame, **extra_cols: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names),
        *(
            (F.col(col) if isinstance(col, str) else col).alias(name)
            for name, col in extra_cols.items()
        ),
    )
