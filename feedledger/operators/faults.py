"""Faults in the delivered files, as the providers sent them.

Each provider has its own rules.  A rule is a condition on the raw row, joined
to its site, so the faults of a file are counted in one pass over its feed and
before anything is repaired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.money import to_money
from feedledger.functions.text import UNKNOWN_METHOD, method_snake, method_upper
from feedledger.functions.times import parse_time
from feedledger.operators.dedupe import dedupe_earliest
from feedledger.operators.dimensions import resolve_sites
from feedledger.specs import EASYENTRY, PARKTECH, VENDPARK, FeedSpec

REPEATED_ID = "repeated_id"


def provider_rules(spec: FeedSpec) -> dict[str, Column]:
    """The faults that can be told from one row of the provider's feed and its site."""
    entry, exit_ = (parse_time(F.col(c), spec.time_pattern) for c in (spec.entry_column, spec.exit_column))
    method, duration = F.col(spec.method_column), F.col(spec.duration_column)
    unparsed = [F.col(c).isNotNull() & parse_time(F.col(c), spec.time_pattern).isNull() for c in spec.time_columns]
    own = {
        PARKTECH: {
            "missing_gross": lambda: to_money(F.col("gross_charge")).isNull(),
            "unknown_method": lambda: method_upper(method) == UNKNOWN_METHOD,
        },
        VENDPARK: {
            "method_format": lambda: method.isNotNull() & ~method.eqNullSafe(method_snake(method)),
            "exit_before_entry": lambda: exit_ < entry,
            "missing_stay": lambda: duration.isNull(),
        },
        EASYENTRY: {
            "missing_exit": lambda: F.col(spec.exit_column).isNull() & (F.col("_site_type") != "barrierless"),
            "negative_duration": lambda: duration.try_cast("int") < 0,
        },
    }[spec.provider]
    return {name: rule() for name, rule in own.items()} | {
        "unknown_site": F.col("canonical_site_id").isNull(),
        "bad_time": reduce(lambda a, b: a | b, unparsed),
    }


def delivery_faults(raw: DataFrame, sites: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows and faulty rows of each delivered file, one row for each fault the provider is known for.

    A row may have several faults, and a repeated line counts each time.
    ParkTech's files also tell how many of their rows deduplication drops, the
    one fault that depends on other files.  Rows that stay are counted for it,
    since an id on very many rows is then cut down before any row moves.
    """
    rules = provider_rules(spec)
    located = resolve_sites(raw, sites, spec.site_key, spec.site_map_key)
    files = located.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("feed_rows"), *(F.count_if(rule).alias(name) for name, rule in rules.items()))
    names = list(rules)
    if spec.provider == PARKTECH:
        kept = dedupe_earliest(raw, spec).groupBy(F.col("_source_file").alias("_file")).agg(F.count(F.lit(1)).alias("_kept"))
        files = files.join(kept, files["_source_file"].eqNullSafe(kept["_file"]), "left").withColumn(
            REPEATED_ID, F.col("feed_rows") - F.coalesce("_kept", F.lit(0)))
        names.append(REPEATED_ID)
    counts = F.array(*(F.struct(F.lit(name).alias("fault"), F.col("feed_rows"), F.col(name).alias("faulty_rows")) for name in names))
    return files.select(F.lit(spec.provider).alias("provider"), "_source_file", F.inline(counts))
