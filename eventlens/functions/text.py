"""Text rendering of rankings and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import utc_text


def ranking_report(window_end: str | Column, ranked: str | Column, key_label: str,
                   key_field: str, title: str = "Until") -> Column:
    """One multi-line report for a window.

    ``ranked`` is an array of structs with fields ``rnk``, ``cnt`` and
    ``key_field``, sorted by rank. The first line names the window end in UTC,
    then one line per rank.
    """
    ranked = F.col(ranked) if isinstance(ranked, str) else ranked
    lines = F.transform(
        ranked,
        lambda r: F.format_string(f"%d. {key_label} %s: %d views",
                                  r["rnk"], r[key_field].cast("string"), r["cnt"]))
    header = F.concat(F.lit(f"{title} "), utc_text(window_end))
    return F.array_join(F.concat(F.array(header), lines), "\n")
