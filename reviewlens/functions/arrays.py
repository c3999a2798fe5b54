"""Array column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_per_key(entries: Column) -> Column:
    """From ``(line_no, key, value)`` structs, a map of each key to its value
    on the latest line (records hold a handful of entries)."""
    ordered = F.sort_array(entries)
    latest = F.filter(ordered, lambda e, i: ~F.exists(
        F.slice(ordered, i + 2, F.greatest(F.size(ordered), F.lit(1))),
        lambda later: later["key"] == e["key"]))
    return F.map_from_entries(F.transform(latest, lambda e: F.struct(e["key"], e["value"])))


def source_lines(places: dict[str, str] | None) -> list[Column]:
    """An aggregate over lines with a ``key``: per name in ``places``, the
    number of the last line with its key, the one whose value counts."""
    if not places:
        return []
    last = [F.max(F.when(F.col("key") == key, F.col("line_no"))).alias(name) for name, key in places.items()]
    return [F.struct(*last).alias("source_lines")]
