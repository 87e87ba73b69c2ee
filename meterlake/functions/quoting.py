"""Quoting and escaping for SQL identifiers, string literals and glob patterns."""

import re


def quoted_name(name: str) -> str:
    """Quote a single SQL identifier, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def quoted_glob(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Hadoop glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def looks_like_glob(path: str) -> bool:
    """Return whether Spark would treat ``path`` as a glob. File streams read rows twice from such paths."""
    return bool(re.search(r"[\\*?\[\]{}]", path))
