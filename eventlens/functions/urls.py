"""URL predicates of the page rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes the streaming hot-page ranking ignores: stylesheets, scripts, images, icons.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")

# The ten static-file suffixes the SQL form of the page ranking excludes.
SQL_STATIC_SUFFIXES = (".png", ".css", ".js", ".txt", ".ico", ".jpg", ".ttf", ".rb", ".html", ".jar")


def has_no_suffix(url: str | Column, suffixes: tuple[str, ...]) -> Column:
    """True when the URL ends in none of ``suffixes``; case-sensitive.

    A query string or fragment hides the suffix: ``/a.js?v=1`` is kept.
    """
    url = F.col(url) if isinstance(url, str) else url
    ends = [url.endswith(s) for s in suffixes]
    return ~reduce(lambda a, b: a | b, ends)


def not_like_suffixes_sql(url: str, suffixes: tuple[str, ...]) -> str:
    """The same predicate as a SQL fragment of ``NOT LIKE`` terms."""
    return " AND ".join(f"{url} NOT LIKE '%{s}'" for s in suffixes)
