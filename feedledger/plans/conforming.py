"""Conforming jobs and the feed diagnostics around them.

Each job takes ``(spark, folder)``; ``folder`` holds the delivered tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.money import money_text, net_of, to_money
from feedledger.functions.text import blank_to_null, method_snake, method_upper, method_with_sentinel
from feedledger.functions.times import parse_time, utc_date
from feedledger.operators.cleanse import apply_steps, gross_from_net_steps
from feedledger.operators.conform import cleanse_easyentry, price_band_lookup
from feedledger.operators.dedupe import dedupe_earliest
from feedledger.operators.dimensions import site_lookup
from feedledger.operators.site_names import nearest_sites, plain_name
from feedledger.plans.ledger import Ledger
from feedledger.specs import (
    CURRENT_FEEDS, EASYENTRY, EASYENTRY_FEED, MONEY, PARKTECH, PARKTECH_FEED, SITE_MAP_COLUMNS,
    VENDPARK, VENDPARK_FEED,
)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Conformed tables -----------------------------------------------------------

def conform_parktech(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).parktech()


def conform_vendpark(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).vendpark()


def conform_easyentry(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).easyentry()


def legacy_conform_parktech(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).legacy_parktech()


def legacy_conform_vendpark(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).legacy_vendpark()


def legacy_conform_easyentry(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).legacy_easyentry()


def unified_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The unified fact, unpublished."""
    return Ledger(spark, folder).transactions()


def unified_legacy_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).legacy_transactions()


def dedupe_parktech_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ParkTech feed rows, one per transaction id (earliest entry wins)."""
    return dedupe_earliest(Ledger(spark, folder).table(PARKTECH_FEED.table), PARKTECH_FEED)


def prepare_sites(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).sites.select(*SITE_MAP_COLUMNS)


def resolve_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's distinct site keys with their canonical site.

    Feed rows are counted per key first (partial aggregation before the
    shuffle), so only one row per key meets the site map.
    """
    ledger = Ledger(spark, folder)
    frames = []
    for spec in CURRENT_FEEDS:
        keys = ledger.table(spec.table).groupBy(F.col(spec.site_key).alias("site_key")).agg(
            F.count(F.lit(1)).alias("feed_rows"))
        lookup = site_lookup(ledger.sites, spec.site_map_key).select("_site_key", "canonical_site_id")
        joined = keys.join(lookup, keys["site_key"] == lookup["_site_key"], "left")
        frames.append(joined.select(F.lit(spec.provider).alias("provider"), "site_key",
                                    "canonical_site_id", "feed_rows"))
    return _union(frames)


def suggest_site_keys(spark: SparkSession, folder: str) -> DataFrame:
    """For rows whose site key is unknown, the site with the most similar name.

    Feed rows are counted per key and name first; the names without a
    known key are few, and only they are compared with the site names.
    """
    ledger = Ledger(spark, folder)
    frames = []
    for spec in CURRENT_FEEDS:
        name = "car_park_name" if spec.provider == VENDPARK else "site_name"
        counted = ledger.table(spec.table).groupBy(
            F.col(spec.site_key).alias("site_key"), F.col(name).alias("feed_site_name")).agg(F.count(F.lit(1)).alias("feed_rows"))
        lookup = site_lookup(ledger.sites, spec.site_map_key)
        frames.append(counted.join(lookup, counted["site_key"] == lookup["_site_key"], "left_anti").select(
            F.lit(spec.provider).alias("provider"), "site_key", "feed_site_name", "feed_rows"))
    unknown = _union(frames).withColumn("plain_name", plain_name(F.col("feed_site_name")))
    return unknown.join(nearest_sites(unknown, ledger.table("site_map")), "plain_name", "left").select(
        "provider", "site_key", "feed_site_name", "feed_rows", "suggested_site_id", "distance")


def paid_duration_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes bought per prepaid (site, price) pair of conformed EasyEntry rows."""
    ledger = Ledger(spark, folder)
    wide = cleanse_easyentry(ledger.table(EASYENTRY_FEED.table), ledger.sites, ledger.tariffs)
    pairs = wide.where(F.col("canonical_site_id").isNotNull() & F.col("gross_charge").isNotNull()).groupBy(
        "canonical_site_id", "gross_charge", "_site_type").agg(F.count(F.lit(1)).alias("rows"))
    bands = price_band_lookup(ledger.tariffs)
    cond = (pairs["canonical_site_id"] == bands["_p_site"]) & (pairs["gross_charge"] == bands["_p_price"])
    joined = pairs.join(bands, cond, "left")
    return joined.select(
        "canonical_site_id", F.col("gross_charge").cast(MONEY),
        F.when(F.col("_site_type") == "barrierless", F.col("_p_minutes")).cast("int").alias("paid_duration_minutes"),
        "rows",
    )


# Feed profiles --------------------------------------------------------------

def parse_feed_times(spark: SparkSession, folder: str) -> DataFrame:
    """How each provider's time columns parse: one aggregate per feed."""
    ledger = Ledger(spark, folder)
    frames = []
    for spec in CURRENT_FEEDS:
        aggs, rows = [], []
        for i, column in enumerate(spec.time_columns):
            text = F.col(column)
            parsed = parse_time(text, spec.time_pattern)
            aggs += [
                F.count_if(text.isNull()).alias(f"n{i}"),
                F.count_if(parsed.isNotNull()).alias(f"p{i}"),
                F.count_if(text.isNotNull() & parsed.isNull()).alias(f"u{i}"),
                F.min(parsed).alias(f"e{i}"),
                F.max(parsed).alias(f"l{i}"),
            ]
            rows.append(F.struct(
                F.lit(spec.provider).alias("provider"), F.lit(column).alias("column_name"),
                F.col("rows"), F.col(f"n{i}").alias("null_values"), F.col(f"p{i}").alias("parsed"),
                F.col(f"u{i}").alias("unparseable"), F.col(f"e{i}").alias("earliest"),
                F.col(f"l{i}").alias("latest"),
            ))
        profile = ledger.table(spec.table).agg(F.count(F.lit(1)).alias("rows"), *aggs)
        frames.append(profile.select(F.inline(F.array(*rows))))
    return _union(frames)


def _method_rules() -> dict[str, tuple[str, callable]]:
    return {
        PARKTECH: ("payment_method", method_with_sentinel),
        VENDPARK: ("payment_type", method_snake),
        EASYENTRY: ("payment_method", method_upper),
    }


def normalise_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw method text per provider and what it normalises to."""
    ledger = Ledger(spark, folder)
    rules = _method_rules()
    frames = []
    for spec in CURRENT_FEEDS:
        column, rule = rules[spec.provider]
        counts = ledger.table(spec.table).groupBy(F.col(column).alias("raw_method")).agg(
            F.count(F.lit(1)).alias("rows"))
        frames.append(counts.select(F.lit(spec.provider).alias("provider"), "raw_method",
                                    rule(F.col("raw_method")).alias("payment_method"), "rows"))
    return _union(frames)


def void_inverted_exits(spark: SparkSession, folder: str) -> DataFrame:
    """VendPark rows whose departure is before arrival (their exit is voided)."""
    raw = Ledger(spark, folder).table(VENDPARK_FEED.table)
    entry = parse_time(F.col("arrival"), VENDPARK_FEED.time_pattern)
    exit_ = parse_time(F.col("departure"), VENDPARK_FEED.time_pattern)
    return raw.where(exit_ < entry).select(
        F.col("txn_ref").alias("transaction_id"), entry.alias("entry_timestamp"),
        exit_.alias("voided_exit"), "stay_minutes")


def repair_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How each provider's durations were obtained after cleansing."""
    ledger = Ledger(spark, folder)
    frames = [w.select("provider", F.col("_duration_outcome").alias("outcome"), "duration_minutes")
              for w in (ledger.parktech_wide(), ledger.vendpark_wide(), ledger.easyentry_wide())]
    return _union(frames).groupBy("provider", "outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("duration_minutes").cast("long").alias("total_minutes"))


MONEY_TEXT_COLUMNS = ("full_price", "discounted_price", "tax_amount", "charged")


def parse_money_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct EasyEntry money text and its signed decimal value."""
    raw = Ledger(spark, folder).table(EASYENTRY_FEED.table)
    cells = raw.select(F.explode(F.array(*[F.col(c) for c in MONEY_TEXT_COLUMNS])).alias("raw_text"))
    counts = cells.where(F.col("raw_text").isNotNull()).groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_text", money_text(F.col("raw_text")).alias("amount"), "rows")


def null_unknown_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, deduplicated ParkTech rows whose unknown gross voids their money."""
    ledger = Ledger(spark, folder)
    wide = ledger.parktech_wide()
    unknown = wide.where(to_money(F.col("_raw_gross_charge")).isNull())
    return unknown.groupBy("canonical_site_id").agg(
        F.count(F.lit(1)).alias("rows_nulled"),
        F.sum(to_money(F.col("_raw_amount_paid"))).cast(MONEY).alias("feed_amount_paid"),
    )


def net_from_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct gross-basis amount and its net at 20% VAT."""
    ledger = Ledger(spark, folder)
    pt = ledger.parktech_wide().select(F.explode(F.array("gross_charge", "discount_amount", "amount_paid")).alias("amount"))
    ee = ledger.easyentry_wide().select(F.explode(F.array("gross_charge", "discount_amount", "discounted_gross")).alias("amount"))
    amounts = pt.unionByName(ee).where(F.col("amount").isNotNull()).distinct()
    return amounts.select(F.col("amount").cast(MONEY), net_of(F.col("amount")).alias("net_amount"))


def gross_from_net(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct VendPark (net, discounted net) pair rebuilt to gross."""
    raw = Ledger(spark, folder).table(VENDPARK_FEED.table)
    pairs = raw.select(to_money(F.col("net_charge")).alias("net_charge"),
                       to_money(F.col("discounted_net")).alias("discounted_net"))
    pairs = pairs.where(F.col("net_charge").isNotNull() & F.col("discounted_net").isNotNull()).distinct()
    rebuilt = apply_steps(pairs.withColumnsRenamed({"net_charge": "_n", "discounted_net": "_d"}),
                          gross_from_net_steps("_n", "_d"))
    return rebuilt.select(
        F.col("_n").alias("net_charge"), F.col("_d").alias("discounted_net"), "gross_charge",
        "discount_amount", "discounted_gross", "vat_rate", "vat_amount", "net_amount_paid",
        F.col("net_charge").alias("net_charge_out"), "net_discount_amount", "amount_paid",
    )


def implied_discount(spark: SparkSession, folder: str) -> DataFrame:
    """EasyEntry's implied discount for each distinct (full, discounted) pair."""
    raw = Ledger(spark, folder).table(EASYENTRY_FEED.table)
    pairs = raw.select(money_text(F.col("full_price")).alias("full_price"),
                       money_text(F.col("discounted_price")).alias("discounted_price"))
    counted = pairs.where(F.col("full_price").isNotNull() & F.col("discounted_price").isNotNull()).groupBy(
        "full_price", "discounted_price").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("full_price", "discounted_price",
                          (F.col("full_price") - F.col("discounted_price")).cast(MONEY).alias("discount_amount"),
                          "rows")


def feed_slices(spark: SparkSession, folder: str) -> DataFrame:
    """EasyEntry rows with no entry time (NULL and blank alike): the prepaid
    barrierless payments and broken ticketed rows."""
    raw = Ledger(spark, folder).table(EASYENTRY_FEED.table)
    return raw.where(blank_to_null(F.col("entry_time")).isNull()).select(
        "id", "site_uuid", "ticket_number", "transaction_time", "full_price", "charged")


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """ParkTech ids on two or more raw rows, and the entry deduplication keeps."""
    ledger = Ledger(spark, folder)
    raw = ledger.table(PARKTECH_FEED.table)
    repeated = raw.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("entry_timestamp").alias("distinct_entries"),
        F.count_distinct("_source_file").alias("files"),
    ).where(F.col("raw_rows") >= 2)
    kept = dedupe_earliest(raw.where(F.col("transaction_id").isNotNull()), PARKTECH_FEED).select(
        "transaction_id", F.col("entry_timestamp").alias("kept_entry"))
    return repeated.join(kept, "transaction_id", "left").select(
        "transaction_id", "raw_rows", "distinct_entries", "files", "kept_entry")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies within a file and lines re-sent in a later file.

    Lines are grouped on all feed columns (NULL equals NULL in grouping).
    One aggregate per line counts its rows and its distinct files; exact
    repeats combine map-side before each of its two shuffles.
    """
    ledger = Ledger(spark, folder)
    frames = []
    for spec in CURRENT_FEEDS:
        per_line = ledger.table(spec.table).groupBy(*spec.columns).agg(
            F.count(F.lit(1)).alias("_rows"), F.count_distinct("_source_file").alias("_files"))
        summary = per_line.agg(
            F.sum("_rows").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("_files").alias("_line_files"),
            F.count_if(F.col("_files") >= 2).alias("resent_lines"),
        )
        frames.append(summary.select(
            F.lit(spec.provider).alias("provider"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            F.col("distinct_lines").cast("long"),
            (F.coalesce(F.col("lines"), F.lit(0)) - F.coalesce(F.col("_line_files"), F.lit(0))).cast("long")
            .alias("copied_within_file"),
            F.col("resent_lines").cast("long"),
        ))
    return _union(frames)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days from payment to arrival per provider, to size reprocessing windows."""
    ledger = Ledger(spark, folder)
    frames = []
    for spec in CURRENT_FEEDS:
        paid = utc_date(parse_time(F.col(spec.time_column), spec.time_pattern))
        lag = F.date_diff(utc_date(F.col("_ingested_at")), paid)
        frames.append(ledger.table(spec.table).select(
            F.lit(spec.provider).alias("provider"), lag.cast("int").alias("lag_days")))
    return _union(frames).groupBy("provider", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
