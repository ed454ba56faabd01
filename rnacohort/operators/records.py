"""Relational helpers for keyed clinical and specimen records.

They exist because the cohort rules need precise, and sometimes unusual, join
semantics:

* ``latest_records`` is an upsert: the newest revision of each key wins.  It is
  a ``max_by`` aggregate, so Spark combines partially on the map side and only
  one struct per key crosses the shuffle (no sort, no window).
* ``overlay_replace`` replaces whole columns from a source: unmatched rows
  become NULL (never ``coalesce`` with the old value).
* ``overlay_matched`` patches matched rows only, even to NULL.
* ``lookup_attach`` is a row-name lookup: it never adds or loses rows and
  refuses a lookup table holding a key twice.

Lookup and patch tables are dimensions (one row per key).  Their joins are
plain equi-joins: adaptive execution broadcasts them when their measured size
is below ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise, so
no size is assumed here.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A lookup table holds a key more than once."""


def _names(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_records(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties resolved arbitrarily,
    which is exact when rows equal in key and order are copies)."""
    keys = _names(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order)).alias("_latest"))
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in rest])
            .select(*df.columns))


def earliest_records(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the least ``order``."""
    keys = _names(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in rest])
            .select(*df.columns))


def overlay_replace(df: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` of ``df`` by the source's values for the same key.

    Rows without a source row get NULL in those columns.  ``source`` must hold
    each key at most once (the caller guarantees it; use
    ``assert_unique`` when unsure).
    """
    src = source.select(key, *cols)
    kept = [c for c in df.columns if c not in cols]
    joined = df.select(*kept).join(src, key, "left")
    return joined.select(*[c for c in df.columns if c in kept or c in cols])


def overlay_matched(df: DataFrame, patch: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Update ``cols`` of rows whose key is in ``patch``, even to NULL; other rows keep theirs.

    Adds a boolean ``patched`` column saying which rows were matched.
    """
    p = patch.select(F.col(key).alias("_pkey"), F.lit(True).alias("_matched"),
                     *[F.col(c).alias(f"_p_{c}") for c in cols])
    joined = df.join(p, df[key] == p["_pkey"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = [F.when(matched, F.col(f"_p_{c}")).otherwise(df[c]).alias(c) if c in cols else df[c]
           for c in df.columns]
    return joined.select(*out, matched.alias("patched"))


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their multiplicity."""
    keys = _names(key)
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, key: str | Sequence[str], what: str = "lookup table") -> None:
    """Raise ``DuplicateKeyError`` when some key occurs twice (one distributed aggregation)."""
    dup = duplicate_keys(df, key).limit(5).collect()
    if dup:
        shown = ", ".join(str(tuple(r)[:-1]) for r in dup)
        raise DuplicateKeyError(f"{what} holds keys more than once: {shown}")


def lookup_attach(df: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                  check: bool = True) -> DataFrame:
    """Attach ``cols`` of ``dim`` by key; never adds or loses rows of ``df``.

    With ``check`` the lookup table is verified to hold each key once, since a
    duplicated key would silently multiply rows.
    """
    lookup = dim.select(key, *cols)
    if check:
        assert_unique(lookup.where(F.col(key).isNotNull()), key)
    return df.join(lookup, key, "left")


def key_coverage(keys: DataFrame, reference: DataFrame, key: str, ref_key: str | None = None) -> DataFrame:
    """``(keys, matched, unmatched)`` of the distinct non-null keys against a reference key set."""
    ref_key = ref_key or key
    distinct = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = reference.select(F.col(ref_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    marked = distinct.join(known.withColumn("_known", F.lit(True)), "_k", "left")
    return marked.agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("_known").isNotNull()).alias("matched"),
        F.count_if(F.col("_known").isNull()).alias("unmatched"),
    )


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group of ``by`` (NULL is a group): the first row in ``order``.

    ``row_number() == 1`` lets Spark apply the group limit before the window
    sort's shuffle, so each task forwards one row per group.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def select_ordered(df: DataFrame, cols: Sequence[str], keep_rest: bool = False) -> DataFrame:
    """Columns in a fixed order, optionally followed by the remaining ones in input order."""
    rest = [c for c in df.columns if c not in cols] if keep_rest else []
    return df.select(*cols, *rest)


def union_tagged(parts: dict[str, DataFrame], col: str, fill: bool = False) -> DataFrame:
    """Stack tables by column name, recording each row's source in ``col``."""
    tagged = [df.withColumn(col, F.lit(tag)) for tag, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=fill)
    return out


def alias_ids(df: DataFrame, col: str, renames: dict[str, str]) -> DataFrame:
    """Replace exact IDs by their new names (other IDs unchanged), e.g. one mislabelled specimen."""
    if not renames:
        return df
    items = []
    for old, new in renames.items():
        items += [F.lit(old), F.lit(new)]
    return df.withColumn(col, F.coalesce(F.try_element_at(F.create_map(*items), F.col(col)), F.col(col)))


def value_counts(df: DataFrame, cols: str | Sequence[str], name: str = "count") -> DataFrame:
    """Frequency of each non-missing value (combination)."""
    keys = _names(cols)
    cond: Column = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count("*").alias(name))


def sorted_levels(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct non-missing values, numbered from 1 within ``by`` (byte order)."""
    from pyspark.sql import Window
    levels = df.select(*by, col).where(F.col(col).isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy(F.col(col).cast("binary"))
    return levels.withColumn("position", F.row_number().over(w).cast("int"))
