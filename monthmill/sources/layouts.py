"""Read one logical table from several physical tables with different schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from monthmill.operators.rows import union_by_name


@dataclass(frozen=True)
class Layout:
    """One physical source of a logical table.

    ``columns`` maps each logical column name to an expression; if empty, the source columns are
    used unchanged. ``label`` identifies the rows that come from this source.
    """

    label: str
    table: str
    columns: Mapping[str, Column | str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source table and map it to the logical schema."""
        df = spark.table(self.table)
        return project(df, self.columns) if self.columns else df


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select each Column or SQL expression in ``columns``, aliased to its key."""
    exprs = (
        F.expr(expr) if isinstance(expr, str) else expr for expr in columns.values()
    )
    return df.select(*exprs).toDF(*columns)


def union_layouts(
    spark: SparkSession, layouts: Sequence[Layout], label_column: str = "source_db"
) -> DataFrame:
    """Union all layouts by name, labelling each row with its source. Missing columns are null."""
    return union_by_name(
        layout.read(spark).select(lit(layout.label).alias(label_column), "*")
        for layout in layouts
    )
