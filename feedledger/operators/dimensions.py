"""Small reference tables: typing, validation and size-checked broadcast.

A dimension is broadcast to every executor only after its row count has been
checked against a bound.  Beyond the bound the join is left to the planner
(sort-merge with adaptive skew handling), so a dimension that grows never
exhausts executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.specs import SITE_KEY_COLUMNS

# Rows we are willing to copy to every executor.  The reference tables hold a
# few hundred rows of under 200 bytes each, so this bound is generous.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      source: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``source`` is a table ``df`` derives from with no more rows than it (for
    example before a ``distinct``); counting that instead avoids running the
    derivation just to size it.
    """
    rows = (source if source is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def _int_text(column: str):
    return F.trim(F.col(column)).try_cast("int").alias(column)


def prepare_sites(site_map: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Type the site map and reject it if a provider key names two sites.

    Capacity and opening hours become integers (after trimming surrounding
    spaces; empty or non-integer text is NULL).  Every other column is kept
    as delivered.  A repeated non-NULL ``parktech_id``, ``vendpark_slug`` or
    ``easyentry_uuid`` would multiply fact rows in the site join, so it raises
    ``ValueError``.  The result is broadcast-hinted when its size allows.
    """
    keys = site_map.select(*SITE_KEY_COLUMNS).limit(max_rows + 1).collect()
    small = len(keys) <= max_rows
    if small:
        # A bounded table: check the keys where they already are.
        repeated = [k for i, k in enumerate(SITE_KEY_COLUMNS)
                    if _has_repeats(row[i] for row in keys)]
    else:
        counts = site_map.agg(*[(F.count(k) - F.count_distinct(k)).alias(k) for k in SITE_KEY_COLUMNS]).first()
        repeated = [k for k in SITE_KEY_COLUMNS if counts[k]]
    if repeated:
        raise ValueError(f"site map repeats provider keys in: {', '.join(repeated)}")
    typed = site_map.select(
        "canonical_site_id", "site_name", "city", _int_text("capacity"),
        "site_type", "payment_type", _int_text("open_hour"), _int_text("close_hour"),
        "ticket_prefix", *SITE_KEY_COLUMNS,
    )
    return F.broadcast(typed) if small else typed


def _has_repeats(values) -> bool:
    seen = set()
    for v in values:
        if v is None:
            continue
        if v in seen:
            return True
        seen.add(v)
    return False


def site_lookup(sites: DataFrame, key: str) -> DataFrame:
    """Site attributes keyed by one provider's key, named so they cannot
    clash with feed columns."""
    return sites.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_site_key"),
        "canonical_site_id",
        F.col("site_name").alias("_site_name"),
        F.col("city").alias("_city"),
        F.col("capacity").alias("_capacity"),
        F.col("site_type").alias("_site_type"),
        F.col("payment_type").alias("_site_payment_type"),
    )


def resolve_sites(df: DataFrame, sites: DataFrame, feed_key: str, site_key: str) -> DataFrame:
    """Left-join feed rows to the site whose ``site_key`` equals ``feed_key``.

    Unmatched rows stay, with NULL site columns (``canonical_site_id``,
    ``_site_name``, ``_city``, ``_capacity``, ``_site_type``,
    ``_site_payment_type``).
    """
    lookup = site_lookup(sites, site_key)
    return df.join(lookup, df[feed_key] == lookup["_site_key"], "left").drop("_site_key")


def prepare_tariffs(tariff_bands: DataFrame) -> DataFrame:
    """Tariff bands with their minute bounds, one row per site and band.

    Copies of a band row collapse.  ``lower_minutes`` is the previous band's
    maximum (NULL for the first band) and ``open_ended`` marks the last band,
    which also prices every longer stay (no multi-day charge).
    """
    bands = tariff_bands.select("canonical_site_id", "band", "max_minutes", "price").distinct()
    w = Window.partitionBy("canonical_site_id").orderBy("max_minutes", "band")
    return bands.select(
        "canonical_site_id", "band", "max_minutes", "price",
        F.lag("max_minutes").over(w).alias("lower_minutes"),
        F.lead("max_minutes").over(w).isNull().alias("open_ended"),
    )


def rate_lookup(df: DataFrame, tariffs: DataFrame, site_col: str, minutes_col: str,
                band_alias: str = "band", price_alias: str = "price") -> DataFrame:
    """Add the band and price a stay of ``minutes_col`` pays at ``site_col``.

    A stay pays the first band whose maximum is at least its length; longer
    stays pay the last band.  A site without bands, or a NULL length, gives
    NULL.  The lookup is an equi-join on the site with a range condition, so
    it runs as a hash join against the (broadcast) tariff table.
    """
    t = tariffs.select(
        F.col("canonical_site_id").alias("_t_site"), F.col("band").alias(band_alias),
        F.col("price").alias(price_alias), F.col("max_minutes").alias("_t_max"),
        F.col("lower_minutes").alias("_t_lower"), F.col("open_ended").alias("_t_open"),
    )
    minutes = df[minutes_col]
    cond = (
        (df[site_col] == t["_t_site"])
        & (t["_t_lower"].isNull() | (minutes > t["_t_lower"]))
        & (t["_t_open"] | (minutes <= t["_t_max"]))
    )
    return df.join(t, cond, "left").drop("_t_site", "_t_max", "_t_lower", "_t_open")


def prepare_routes(processor_routes: DataFrame) -> DataFrame:
    """Processor routes, one row per provider and card class (copies collapse)."""
    return processor_routes.select("provider", "card_class", "psp", "acquirer").distinct()


def prepare_schemes(discount_schemes: DataFrame) -> DataFrame:
    """Discount schemes keyed by their exact code."""
    return discount_schemes.select(
        "discount_code", "product_id", "kind", "percent_off", "free_minutes", "badge_vehicle",
    )
