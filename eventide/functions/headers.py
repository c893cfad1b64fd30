"""HTTP header handling for request logs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_header_name(name: Column) -> Column:
    """Split at '-' or '_', capitalise each part, join with '-' (``user_agent`` -> ``User-Agent``)."""
    parts = F.split(name, "[-_]")
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))),
                                                              F.lower(F.substr(p, F.lit(2))))), "-")


def last_wins(entries: Column) -> Column:
    """Keep, for each repeated ``name``, only its last entry (arrival order otherwise kept)."""
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                  lambda later: later["name"] == e["name"]))


def normalised_headers(headers: Column) -> Column:
    """``array<struct<name, value>>`` with names normalised, null names dropped, later repeats winning."""
    named = F.filter(headers, lambda h: h["name"].isNotNull())
    renamed = F.transform(named, lambda h: F.struct(normalise_header_name(h["name"]).alias("name"),
                                                    h["value"].alias("value")))
    return last_wins(renamed)
