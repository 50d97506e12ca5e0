"""Render ``str.format``-style SQL templates without interpolating raw values."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from string import Formatter

from monthmill.tables.quoting import quote_string_literal

_FIELD = r"\{\w+(?::[^{}\s]*)?\}"

# SQL comments are matched only so that an apostrophe inside one does not start a string literal.
_TOKEN = re.compile(
    rf"""--[^\n]*|/\*.*?\*/
    |(?P<raw>\b[rR](?:'[^']*'|"[^"]*"))
    |(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
    |(?P<quoted_name>`[^`]*`)
    |(?P<bare>(?:[\w.]*+{_FIELD})+[\w.]*)""",
    re.DOTALL | re.VERBOSE,
)

_NAME = re.compile(r"[A-Za-z_]\w*(\.\w+)*", re.ASCII)
_NAME_FRAGMENT = re.compile(r"\w*(\.\w+)*", re.ASCII)


def has_placeholders(template: str, param_names: Collection[str]) -> bool:
    """Return whether a template's braces are placeholders rather than regex or JSON syntax.

    They count as placeholders if any pair references one of ``param_names``, or if a string
    literal consists of a single ``{name}``.
    """
    referenced = set(re.findall(r"\{(\w+)[:}]", template))
    return bool(
        referenced.intersection(param_names)
        or re.search(r"""(['"])\{[^\W\d]\w*\}\1""", template)
    )


def resolve_placeholders(template: str, params: Mapping[str, object]) -> str:
    """Substitute ``{name}`` placeholders so that no value can change the query's structure.

    Values inside quotes or backticks are escaped. Values that form part of an identifier, as in
    ``{db}.t`` or ``t{n}``, may contain only letters, digits, underscores and dots. A standalone
    value is inlined if it is a valid identifier and bound as ``:name`` otherwise.
    """

    def resolve_token(token: re.Match[str]) -> str:
        if (name := token[0][1:-1]).isidentifier() and token.lastgroup == "bare":
            value = params[name]
            return (
                value
                if isinstance(value, str) and _NAME.fullmatch(value)
                else f":{name}"
            )
        if token.lastgroup:
            return _EscapingFormatter(_ESCAPES[token.lastgroup]).vformat(
                token[0], (), params
            )
        return token[0]

    try:
        return _TOKEN.sub(resolve_token, template)
    except LookupError as error:
        raise ValueError(
            f"The query has a placeholder without a value: {error}"
        ) from error


class _EscapingFormatter(Formatter):
    def __init__(self, escape: Callable[[str], str]) -> None:
        self.escape = escape

    def format_field(self, value: object, format_spec: str) -> str:
        return self.escape(format(value, format_spec))


def _validate_raw_value(value: str) -> str:
    if not _NAME_FRAGMENT.fullmatch(value):
        raise ValueError(f"{value!r} cannot be part of a name or of a raw string")
    return value


_ESCAPES: Mapping[str, Callable[[str], str]] = {
    "raw": _validate_raw_value,
    "text": lambda value: quote_string_literal(value)[1:-1].replace('"', '\\"'),
    "quoted_name": lambda value: value.replace("`", "``"),
    "bare": _validate_raw_value,
}
