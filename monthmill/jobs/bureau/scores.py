"""Load score files into a month-partitioned table and quarantine invalid lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from monthmill.functions.months import MONTH, month_key
from monthmill.sources.deliveries import Field, parse_delimited, parse_json_lines
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table

SCORE_FIELDS = (
    Field("customer_id", "bigint", required=True),
    Field("score", "int", max_digits=4),
    Field("scored_on", "date", required=True),
    Field("remark", "string"),
)

_PARSERS = {
    "csv": lambda lines: parse_delimited(lines, SCORE_FIELDS, separator=";"),
    "json": lambda lines: parse_json_lines(lines, SCORE_FIELDS),
}


@dataclass(frozen=True)
class ScoreLoadResult:
    """The table of accepted scores and the quarantine table of rejected raw lines."""

    scores: Table
    quarantine: Table


def load_score_files(
    spark: SparkSession, input_dir: str, file_format: str, warehouse: Warehouse
) -> ScoreLoadResult:
    """Load all ``csv`` or ``json`` score files in ``input_dir``, overwriting the previous load.

    Files are split by line, so even a single large file is parsed in parallel, and only once.
    """
    if file_format not in _PARSERS:
        raise ValueError(
            f"Score files come as {' or '.join(_PARSERS)}, not as {file_format!r}"
        )
    table_name = f"bureau_scores_{file_format}"
    columns = {field.name: field.kind for field in SCORE_FIELDS} | {MONTH: "string"}
    result = ScoreLoadResult(
        warehouse.table(table_name, columns=columns),
        warehouse.table(
            f"{table_name}_rejected", columns={"raw_line": "string"}, partition_by=()
        ),
    )
    parsed = _PARSERS[file_format](
        spark.read.text(input_dir, recursiveFileLookup=True)
    ).persist()
    try:
        replace_table(
            result.quarantine, parsed.filter(~col("accepted")).select("raw_line")
        )
        accepted = parsed.filter("accepted").withColumn(MONTH, month_key("scored_on"))
        replace_table(result.scores, accepted.select(*columns))
    finally:
        parsed.unpersist()
    return result
