"""Format lists of constants as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_list(values: Iterable[int | str]) -> str:
    """Format integers or simple strings for ``IN (...)`` or ``array(...)``; return ``NULL`` if empty.

    Spark parses hundreds of literals in the time it takes to build a few with ``lit`` or ``isin``.
    """
    return ", ".join(map(repr, values)) or "NULL"
