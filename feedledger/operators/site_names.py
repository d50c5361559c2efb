"""Suggesting sites for feed rows whose site key is unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.operators.dimensions import bounded_broadcast


def plain_name(name: Column) -> Column:
    """Lower case, trimmed, each run of white space made one space."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def nearest_sites(names: DataFrame, sites: DataFrame) -> DataFrame:
    """(plain_name, suggested_site_id, distance) for every ``plain_name`` given.

    The suggestion is the site whose name takes the fewest single-character
    edits, the smallest id among equals.  However far it is, it is given.

    Names that some site has as they are find it by an equal join.  Only the
    others are compared with every site name, as any of them may be nearest;
    both sides hold different names, not feed rows, and the sites are a
    small reference table.
    """
    known = sites.groupBy(plain_name(F.col("site_name")).alias("_site_plain")).agg(
        F.min("canonical_site_id").alias("_site_id"))
    known = bounded_broadcast(known, source=sites)
    wanted = names.select("plain_name").where(F.col("plain_name").isNotNull()).distinct()
    equal = F.col("plain_name") == F.col("_site_plain")
    exact = wanted.join(known, equal).select("plain_name", F.col("_site_id").alias("suggested_site_id"), F.lit(0).alias("distance"))
    compared = wanted.join(known, equal, "left_anti").join(known, F.col("_site_plain").isNotNull()).select(
        "plain_name", F.struct(F.levenshtein("plain_name", "_site_plain").alias("distance"), "_site_id").alias("found"))
    nearest = compared.groupBy("plain_name").agg(F.min("found").alias("found")).select(
        "plain_name", F.col("found._site_id").alias("suggested_site_id"), F.col("found.distance").alias("distance"))
    return exact.unionByName(nearest)
