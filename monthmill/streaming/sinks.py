"""Idempotent sinks that merge a stream into tables.

Duplicates and late rows can arrive months apart, which rules out watermarks, and without a
watermark the state store grows unbounded. The target tables are therefore the only state. Each
batch looks up its keys in the partitions it touches and appends only the changes, so a replay
writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from monthmill.session import ScratchStorage
from monthmill.tables.commits import is_built
from monthmill.tables.merge import append_changes, insert_missing, read_matching_rows
from monthmill.tables.quoting import sql_name, quote_qualified_name
from monthmill.tables.table import Table
from monthmill.tables.writers import append_rows


def hash_bucket(key: str, n_buckets: int) -> Column:
    """Return a hash partition value so tables with no month column can be compacted by bucket."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class DeduplicatingSink:
    """A sink that appends rows deduplicated by ``key``. Rows sharing a key must be identical."""

    table: Table
    key: Sequence[str]

    @property
    def tables(self) -> list[Table]:
        return [self.table]

    def absorb(self, batch: DataFrame) -> None:
        insert_missing(self.table, batch, self.key)


@dataclass(frozen=True)
class UpsertSink:
    """A sink that keeps the row with the greatest ``order_by`` values for each key.

    Changed rows are appended to ``table``, and the catalog view ``view`` exposes the latest row
    per key.
    """

    table: Table
    view: str
    key: Sequence[str]
    order_by: Sequence[str]

    @property
    def tables(self) -> list[Table]:
        return [self.table]

    def absorb(self, batch: DataFrame, same_keys: DataFrame | None = None) -> None:
        append_changes(self.table, batch, self.key, self.order_by, same_keys)
        self._register_view(batch.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame before the first batch."""
        if not self.table.exists(spark):
            return self.table.empty(spark)
        self._register_view(spark)
        return spark.table(self.view)

    def _register_view(self, spark: SparkSession) -> None:
        """Grouping by the partition keys too lets a filter on them prune the scan."""
        if spark.catalog.tableExists(self.view):
            return
        columns = self.table.read(spark).columns
        group_cols = [
            name for name in columns if name in (*self.key, *self.table.partition_by)
        ]
        values_sql, order_by_sql, group_by_sql = (
            ", ".join(map(sql_name, names))
            for names in (
                [name for name in columns if name not in group_cols],
                self.order_by,
                group_cols,
            )
        )
        select_exprs = (
            sql_name(c) if c in group_cols else f"_latest.{sql_name(c)}"
            for c in columns
        )
        spark.sql(f"""
            CREATE VIEW {quote_qualified_name(self.view)} AS SELECT {", ".join(select_exprs)} FROM (
                SELECT {group_by_sql}, max_by(struct({values_sql}), struct({order_by_sql})) AS _latest
                FROM {quote_qualified_name(self.table.full_name)} GROUP BY {group_by_sql})
        """)


@dataclass(frozen=True)
class AggregatingSink:
    """A sink that maintains one aggregate row per group over all distinct rows received.

    The ledger is scanned once per batch, for the groups in that batch. New rows are appended to
    the ledger and those groups are re-aggregated. Aggregates are recomputed rather than
    incremented, so replaying the batch recovers from a failure between the two writes.

    Attributes:
        ledger: Table of distinct rows. Each group must map to a single partition.
        summaries: Sink for the aggregates. Its ``key`` is the grouping key, and its ``order_by``
            must increase as the group gains rows, like a row count.
        summarize: Computes the aggregates from all ledger rows of the affected groups.
        prepare: Transforms a batch into ledger rows, which may contain duplicates.
    """

    ledger: Table
    summaries: UpsertSink
    summarize: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame]

    @property
    def tables(self) -> list[Table]:
        return [self.ledger, *self.summaries.tables]

    def absorb(self, batch: DataFrame) -> None:
        with ScratchStorage() as scratch:
            prepared_df = new_df = combined_df = scratch.store(
                self.prepare(batch).distinct()
            )
            if is_built(batch.sparkSession, self.ledger):
                existing_df = scratch.store(
                    read_matching_rows(self.ledger, prepared_df, self.summaries.key)
                )
                new_df = prepared_df.subtract(existing_df.select(*prepared_df.columns))
                combined_df = new_df.unionByName(existing_df)
            append_rows(self.ledger, new_df)
            self.summaries.absorb(self.summarize(combined_df), same_keys=prepared_df)
