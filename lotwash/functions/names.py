"""Quoting of identifiers and string literals for SQL expressions."""

import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quoted(name) for name in names]


def join_identifiers(names: Iterable[str]) -> str:
    """Return ``names`` as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_identifiers(names))


def literal(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded rather than escaped if it has special chars."""
    if re.fullmatch(r"[\w ./-]*", text, re.ASCII):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
