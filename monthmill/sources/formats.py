"""File formats and compression codecs for table storage."""

from __future__ import annotations

from dataclasses import dataclass

# Supported formats and codecs. Use None for no compression.
FILE_FORMATS = ("parquet", "csv", "json")
COMPRESSIONS = ("snappy", "gzip", "bzip2")

# By default Spark truncates timestamps to milliseconds and reads malformed records as nulls.
_TEXT_OPTIONS = {
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default the JSON reader rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# RFC 4180 quoting. Null is an empty field and an empty string is a pair of quotes. Multiline
# records make CSV files unsplittable (one task per file), so writers keep them small.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The CSV reader treats any field equal to nullValue (default: empty string) as null, even if quoted.
# With a sentinel that never occurs in the data, only unquoted empty fields are read as null.
_CSV_NULL_OPTIONS = {"nullValue": "null-7f3c9a51e2d84b06a1c5d9e04b7f2863"}


@dataclass(frozen=True)
class Storage:
    """A file format and compression codec, with the options needed for a lossless round trip."""

    file_format: str = "parquet"
    compression: str | None = "snappy"

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Format {self.file_format!r} is not one of {FILE_FORMATS}"
            )
        if self.compression is not None and self.compression not in COMPRESSIONS:
            raise ValueError(
                f"Compression {self.compression!r} is not one of {COMPRESSIONS}"
            )
        if (self.file_format, self.compression) == ("parquet", "bzip2"):
            raise ValueError("Compression 'bzip2' is not available for Parquet")

    @property
    def codec(self) -> str:
        """The compression codec name used by Spark."""
        return self.compression or "none"

    @property
    def read_options(self) -> dict[str, str]:
        """Options for reading files, by path or through the catalog."""
        format_options = {
            "parquet": {},
            "csv": _TEXT_OPTIONS | _CSV_OPTIONS | _CSV_NULL_OPTIONS,
            "json": _TEXT_OPTIONS | _JSON_OPTIONS,
        }
        return {"compression": self.codec} | format_options[self.file_format]

    def write_options(self, n_columns: int) -> dict[str, str]:
        """Return the options for writing files with ``n_columns`` columns.

        Single-column CSV files write null as the sentinel, because readers skip blank lines.
        """
        options = self.read_options.items()
        return {
            key: value
            for key, value in options
            if n_columns == 1 or key not in _CSV_NULL_OPTIONS
        }


SNAPPY_PARQUET = Storage()
