"""Lookups into the repeated ``event_params`` key/value list.

Each entry is ``struct<key, value struct<string_value, int_value, float_value,
double_value>>`` with one slot normally filled. A key can repeat; a lookup takes
the first entry with that key, and an absent key gives NULL. These are plain
Catalyst expressions (``filter`` plus ``get``), so they stay inside whole-stage
code generation and never raise on empty lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "float_value", "double_value")


def _slot_name(slot: str) -> str:
    name = slot if slot.endswith("_value") else f"{slot}_value"
    if name not in SLOTS:
        raise ValueError(f"unknown parameter slot {slot!r}; expected one of {SLOTS}")
    return name


def param_entry(key: str, params: str | Column = "event_params") -> Column:
    """The first entry of ``params`` whose key equals ``key``, else NULL."""
    arr = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(arr, lambda p: p["key"] == F.lit(key)), 0)


def event_param(key: str, slot: str = "string", params: str | Column = "event_params") -> Column:
    """One value slot of the first entry with ``key``; NULL when absent."""
    return param_entry(key, params)["value"][_slot_name(slot)]


def param_values(key: str, slot: str = "int", params: str | Column = "event_params") -> Column:
    """Array of one slot over every entry with ``key`` (repeats included)."""
    arr = F.col(params) if isinstance(params, str) else params
    name = _slot_name(slot)
    return F.transform(F.filter(arr, lambda p: p["key"] == F.lit(key)), lambda p: p["value"][name])


def param_sum(key: str, slot: str = "int", params: str | Column = "event_params") -> Column:
    """Sum of one slot over every entry with ``key``; NULL slots add 0, no entry gives 0."""
    vals = param_values(key, slot, params)
    return F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))


def has_repeated_key(params: str | Column = "event_params") -> Column:
    """True when some key occurs more than once in the list (NULL keys compare equal)."""
    arr = F.col(params) if isinstance(params, str) else params
    keys = F.transform(arr, lambda p: p["key"])
    return F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))
