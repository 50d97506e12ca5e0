"""Quote and format identifiers, literals and types for Spark SQL DDL statements."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def sql_name(identifier: str) -> str:
    """Quote a column name or one part of a table name with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_qualified_name(qualified_name: str) -> str:
    """Quote each part of a qualified name such as ``database.table``."""
    return ".".join(map(sql_name, qualified_name.split(".")))


def quote_string_literal(value: str) -> str:
    """Quote a string literal, also escaping braces so Spark does not substitute ``${...}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def format_sql_type(data_type: DataType) -> str:
    """Format a data type as DDL. Unlike ``simpleString``, this quotes nested field names."""
    match data_type:
        case ArrayType():
            return f"array<{format_sql_type(data_type.elementType)}>"
        case MapType():
            return f"map<{format_sql_type(data_type.keyType)},{format_sql_type(data_type.valueType)}>"
        case StructType():
            fields = (
                f"{sql_name(field.name)}:{format_sql_type(field.dataType)}"
                for field in data_type
            )
            return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def format_sql_options(options: Mapping[str, str]) -> str:
    """Format options as a parenthesized list for an ``OPTIONS`` clause."""
    return (
        "("
        + ", ".join(
            f"{quote_string_literal(k)} = {quote_string_literal(v)}"
            for k, v in options.items()
        )
        + ")"
    )
