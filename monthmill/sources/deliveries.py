"""Strict line-by-line parsing of incoming text files against a declared schema.

Spark's CSV and JSON readers coerce or guess at bad values. These parsers instead validate every
line, so that invalid ones can be quarantined unchanged. Both return ``accepted``, the declared
fields and ``raw_line``. Accepted rows have only their fields, and rejected rows only the raw line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    nullif,
    schema_of_variant,
    size,
    split,
    trim,
    try_variant_get,
    when,
    xxhash64,
)

from monthmill.functions.text import parse_strict_date, parse_strict_bigint

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Field:
    """A schema field. In delimited text, numbers are unsigned and limited to ``max_digits``."""

    name: str
    kind: Literal["bigint", "int", "date", "string"]
    required: bool = False
    max_digits: int = 18
    date_layout: str = "yyyy-MM-dd"


class _ParsedField(NamedTuple):
    """A field's typed value, which is null if the field is either absent or malformed."""

    value: Column
    is_absent: Column


def parse_delimited(
    lines_df: DataFrame, fields: Sequence[Field], separator: str
) -> DataFrame:
    """Parse delimited lines by splitting on every ``separator``, with no quoting or trimming.

    Empty lines and header lines are skipped anywhere in the input. Empty fields become null.
    """
    header = separator.join(field.name for field in fields)
    split_df = (
        lines_df.toDF("raw_line")
        .filter(~col("raw_line").isin("", header))
        .withColumn("_parts", split("raw_line", re.escape(separator)))
    )
    parsed_fields = {}
    for index, field in enumerate(fields):
        text = get("_parts", index)
        match field.kind:
            case "string":
                value = nullif(text, lit(""))
            case "date":
                value = parse_strict_date(text, field.date_layout)
            case _:
                value = parse_strict_bigint(text, field.max_digits).try_cast(field.kind)
        parsed_fields[field] = _ParsedField(value, is_absent=text == "")
    return _with_validation_result(
        split_df, size("_parts") == len(fields), parsed_fields
    )


def parse_json_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse JSON Lines input with exactly one object per line. Blank lines are skipped.

    Values must match their field's JSON type: quoted numbers and decimals are not integers. Keys
    are case-sensitive, duplicate keys take the last value and undeclared keys are ignored.
    """

    def parse_fields_as(data_type: str) -> Column:
        return from_json(
            "raw_line", ", ".join(f"`{field.name}` {data_type}" for field in fields)
        )

    # An object with duplicate keys cannot be parsed as a variant, so Spark skips that field. To
    # detect this, the few lines with nested objects also have their fields parsed as strings.
    is_nested = col("raw_line").like("%{%{%")
    parsed_df = (
        lines_df.toDF("raw_line")
        .filter(trim("raw_line") != "")
        .withColumn("_typed", parse_fields_as("variant"))
        .withColumn("_text", when(is_nested, parse_fields_as("string")))
    )
    is_well_formed = _is_single_json_object(col("raw_line"))
    parsed_fields = {}
    for field in fields:
        variant = col("_typed")[field.name]
        values_match = col("_text")[field.name].eqNullSafe(variant.try_cast("string"))
        is_well_formed &= col("_text").isNull() | values_match
        is_absent = variant.isNull() | is_variant_null(variant)
        parsed_fields[field] = _ParsedField(
            _parse_json_value(variant, field), is_absent
        )
    return _with_validation_result(parsed_df, is_well_formed, parsed_fields)


def _is_single_json_object(line: Column) -> Column:
    """Check that a line is exactly one syntactically valid JSON object.

    Syntax is checked separately because Spark recovers from errors in the fields it reads. It also
    ignores trailing content after the first value. To detect that, the line is wrapped in an array
    that ends with a sentinel: the line's own hash, which the line cannot contain.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped_line = concat(lit("["), line, lit(',{"_seal":"'), sentinel, lit('"}]'))
    entries = from_json(wrapped_line, "array<struct<_seal string>>", _STRICT_JSON)
    return line.rlike(r"^\s*\{") & (get(entries, 1)["_seal"] == sentinel)


def _parse_json_value(variant: Column, field: Field) -> Column:
    json_type = schema_of_variant(variant)
    if field.kind in ("bigint", "int"):
        return when(json_type == "BIGINT", try_variant_get(variant, "$", field.kind))
    text = when(json_type == "STRING", try_variant_get(variant, "$", "string"))
    return parse_strict_date(text, field.date_layout) if field.kind == "date" else text


def _with_validation_result(
    lines_df: DataFrame,
    is_well_formed: Column,
    parsed_fields: Mapping[Field, _ParsedField],
) -> DataFrame:
    is_valid = is_well_formed
    for field, parsed in parsed_fields.items():
        has_value = col(field.name).isNotNull()
        is_valid &= has_value if field.required else has_value | parsed.is_absent
    accepted = col("accepted")
    return (
        lines_df.withColumns(
            {field.name: parsed.value for field, parsed in parsed_fields.items()}
        )
        .withColumn("accepted", is_valid.eqNullSafe(True))
        .select(
            accepted,
            *(
                when(accepted, col(field.name)).alias(field.name)
                for field in parsed_fields
            ),
            when(~accepted, col("raw_line")).alias("raw_line"),
        )
    )
