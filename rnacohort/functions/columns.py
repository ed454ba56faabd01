"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Each documents how it treats NULL, because the cohort rules
depend on it (a missing part prints as ``NA``; a missing value is never
clamped to a number; a substring test on NULL is false).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_id(c: Column | str, width: int = 8, fill: str = "0") -> Column:
    """Left-pad an ID to ``width`` characters; longer IDs are kept whole (``lpad`` alone truncates)."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def strip_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Remove every occurrence of each literal token, anywhere in the text."""
    pattern = "|".join(re.escape(t) for t in tokens)
    return F.regexp_replace(_col(c), pattern, "")


def interaction_key(cols: Iterable[Column | str], sep: str = ".") -> Column:
    """Join parts with ``sep``; a NULL part is printed as ``NA`` instead of nulling the key."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols]
    return F.concat_ws(sep, *parts)


def contains_token(c: Column | str, token: str) -> Column:
    """Case-sensitive literal substring test; false (not NULL) on missing input."""
    return F.coalesce(_col(c).contains(token), F.lit(False))


def gene_id(c: Column | str) -> Column:
    """Gene ID of a versioned feature: the text before the first ``.`` (or the whole text)."""
    return F.substring_index(_col(c), ".", 1)


def gene_version(c: Column | str) -> Column:
    """Version of a feature: the text after the first ``.`` up to any next ``.``; NULL without one."""
    return F.get(F.split(_col(c), "[.]"), 1)


def parse_censored_age(c: Column | str) -> Column:
    """``90+`` -> 90.0: drop every ``+``, trim, parse as a number; bad text gives NULL."""
    text = F.trim(F.regexp_replace(_col(c), "[+]", ""))
    return F.when(text.rlike(r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE]-?[0-9]+)?$"), text.try_cast("double"))


def square(c: Column | str) -> Column:
    """``x * x``; NULL stays NULL (used for RIN squared)."""
    c = _col(c)
    return c * c


def minutes_to_hours(c: Column | str) -> Column:
    return _col(c) / F.lit(60.0)


def clamp_min(c: Column | str, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL (``greatest`` would give the floor)."""
    c = _col(c)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def parse_bool_text(c: Column | str) -> Column:
    """``true``/``false`` in any case, ignoring surrounding spaces; other text gives NULL."""
    t = F.lower(F.trim(_col(c).cast("string")))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)).otherwise(
        F.lit(None).cast("boolean"))


def in_order(cells: Column, size: Column | int) -> Column:
    """Values of ``(position, value)`` cells as an array of ``size`` values; a position without a cell is NULL.

    The missing positions are added and the array is sorted once.
    """
    positions = F.when(F.lit(size) > 0, F.sequence(F.lit(0), F.lit(size) - 1)).otherwise(F.array().cast("array<int>"))
    absent = F.array_except(positions, F.transform(cells, lambda c: c["position"]))
    # a cell's value with its position replaced keeps the struct's type
    blank = F.transform(absent, lambda p: F.struct(p.alias("position"), F.get(cells, F.lit(-1))["value"].alias("value")))
    return F.transform(F.sort_array(F.concat(cells, blank)), lambda c: c["value"])
