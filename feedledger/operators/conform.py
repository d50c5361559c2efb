"""Conforming each provider's raw feed to the canonical transaction.

Every job has two stages.  ``cleanse_*`` returns a *wide* frame holding the
canonical values under their canonical names, the site columns from the
site join (prefixed ``_``), and a few raw values and repair outcomes used by
diagnostics (also prefixed ``_``).  :func:`to_transactions` (or
:func:`to_legacy_transactions`) then projects the canonical columns in
order with their declared types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.money import dec, money_text, to_money
from feedledger.functions.text import method_snake, method_upper, method_with_sentinel
from feedledger.functions.times import parse_time
from feedledger.operators.cleanse import (
    MISSING, REPORTED, apply_steps, gross_from_net_steps, nets_from_gross, repaired_duration,
    void_inverted_exit,
)
from feedledger.operators.dedupe import dedupe_earliest
from feedledger.operators.dimensions import resolve_sites
from feedledger.specs import (
    EASYENTRY_FEED, EASYENTRY_V1_FEED, FINANCIAL_COLUMNS, LEGACY_TRANSACTION_SCHEMA, MONEY,
    PARKTECH_FEED, PARKTECH_V1_FEED, RATE, TRANSACTION_SCHEMA, VAT_RATE, VENDPARK_FEED,
    VENDPARK_V1_FEED, FeedSpec,
)

BARRIERLESS = "barrierless"

# Canonical site columns and the wide-frame columns that carry them.
_SITE_SOURCES = {
    "site_name": "_site_name",
    "city": "_city",
    "capacity": "_capacity",
    "site_type": "_site_type",
    "payment_type": "_site_payment_type",
}


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def _times(spec: FeedSpec):
    entry = parse_time(F.col(spec.entry_column), spec.time_pattern)
    exit_ = parse_time(F.col(spec.exit_column), spec.time_pattern)
    paid = parse_time(F.col(spec.time_column), spec.time_pattern) if spec.time_column else None
    return entry, exit_, paid


def _project(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, typed, in a single projection."""
    exprs = []
    for name, dtype in schema:
        if name == "_cleansed_at":
            source = "current_timestamp()"
        else:
            source = f"`{_SITE_SOURCES.get(name, name)}`"
        exprs.append(f"CAST({source} AS {dtype}) AS `{name}`")
    return df.selectExpr(*exprs)


def to_transactions(wide: DataFrame) -> DataFrame:
    """The 34 canonical columns of a cleansed frame, in order and typed."""
    return _project(wide, TRANSACTION_SCHEMA)


def to_legacy_transactions(wide: DataFrame) -> DataFrame:
    """The 21 legacy canonical columns of a cleansed legacy frame."""
    return _project(wide, LEGACY_TRANSACTION_SCHEMA)


# --------------------------------------------------------------------------
# Current generation
# --------------------------------------------------------------------------

def cleanse_parktech(raw: DataFrame, sites: DataFrame, vat_rate=VAT_RATE, by_load_time: bool = True,
                     unique_ids: bool = False) -> DataFrame:
    """ParkTech: dedupe ids, parse ISO times, null unknown methods and charges.

    A NULL (or unparseable) gross makes all nine money and rate fields NULL,
    even those the feed supplied: the payment's value is unknown.  Net values
    are r2(x / 1.2) of gross, discount and amount paid.  With ``unique_ids``
    the rows hold each id once already, so none is looked for again.
    """
    spec = PARKTECH_FEED
    entry, exit_, paid = _times(spec)
    parsed = (raw if unique_ids else dedupe_earliest(raw, spec, by_load_time)).select(
        F.col("transaction_id"),
        F.col("site_id").alias("_feed_site_key"),
        F.col("vrm"),
        _null("string").alias("ticket_number"),
        entry.alias("entry_timestamp"),
        exit_.alias("exit_timestamp"),
        paid.alias("transaction_time"),
        F.col("duration_minutes").try_cast("int").alias("duration_minutes"),
        _null("int").alias("paid_duration_minutes"),
        method_with_sentinel(F.col("payment_method")).alias("payment_method"),
        F.col("card_scheme"),
        F.col("discount_code"),
        F.col("product_id"),
        to_money(F.col("gross_charge")).alias("_gross"),
        to_money(F.col("discount_amount")).alias("_discount"),
        to_money(F.col("discounted_charge")).alias("_discounted"),
        F.col("vat_rate").try_cast(RATE).alias("_vat_rate"),
        to_money(F.col("vat_amount")).alias("_vat"),
        to_money(F.col("amount_paid")).alias("_paid"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
        F.col("gross_charge").alias("_raw_gross_charge"),
        F.col("amount_paid").alias("_raw_amount_paid"),
    )
    known = F.col("_gross").isNotNull()
    money = {
        "gross_charge": F.col("_gross"),
        "discount_amount": F.col("_discount"),
        "discounted_gross": F.col("_discounted"),
        "vat_rate": F.col("_vat_rate"),
        "vat_amount": F.col("_vat"),
        "amount_paid": F.col("_paid"),
        **nets_from_gross(F.col("_gross"), F.col("_discount"), F.col("_paid"), vat_rate),
    }
    staged = parsed.withColumns({
        **{c: F.when(known, money[c]) for c in FINANCIAL_COLUMNS},
        "_duration_outcome": F.when(F.col("duration_minutes").isNotNull(), F.lit(REPORTED)).otherwise(F.lit(MISSING)),
    })
    return resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)


def cleanse_vendpark(raw: DataFrame, sites: DataFrame, vat_rate=VAT_RATE) -> DataFrame:
    """VendPark: UK times, inverted exits voided, durations repaired, gross
    rebuilt from the net charge and discounted net (feed VAT and paid are
    recomputed, not trusted)."""
    spec = VENDPARK_FEED
    entry, exit_, paid = _times(spec)
    parsed = raw.select(
        F.col("txn_ref").alias("transaction_id"),
        F.col("car_park_slug").alias("_feed_site_key"),
        F.col("vrm"),
        _null("string").alias("ticket_number"),
        entry.alias("entry_timestamp"),
        exit_.alias("_parsed_exit"),
        paid.alias("transaction_time"),
        _null("int").alias("paid_duration_minutes"),
        method_snake(F.col("payment_type")).alias("payment_method"),
        F.col("card_scheme"),
        F.col("discount_code"),
        F.col("product_id"),
        to_money(F.col("net_charge")).alias("_net"),
        to_money(F.col("discounted_net")).alias("_discounted_net"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
        F.col("amount_paid").alias("_raw_amount_paid"),
        F.col("vat_amount").alias("_raw_vat_amount"),
        F.col("stay_minutes").alias("_raw_duration"),
    )
    voided = parsed.withColumn("exit_timestamp", void_inverted_exit(F.col("entry_timestamp"), F.col("_parsed_exit")))
    duration, outcome = repaired_duration(F.col("_raw_duration"), F.col("entry_timestamp"),
                                          F.col("exit_timestamp"), flip_negative=False)
    repaired = voided.withColumns({"duration_minutes": duration, "_duration_outcome": outcome})
    staged = apply_steps(repaired, gross_from_net_steps("_net", "_discounted_net", vat_rate))
    return resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)


def price_band_lookup(tariffs: DataFrame) -> DataFrame:
    """(site, price) -> band and its maximum minutes, one row per pair."""
    return tariffs.groupBy("canonical_site_id", "price").agg(
        F.min("band").alias("_p_band"), F.min("max_minutes").alias("_p_minutes"),
    ).withColumnRenamed("canonical_site_id", "_p_site").withColumnRenamed("price", "_p_price")


def cleanse_easyentry(raw: DataFrame, sites: DataFrame, tariffs: DataFrame, vat_rate=VAT_RATE) -> DataFrame:
    """EasyEntry: pound text parsed (sign kept), discount implied, negative
    durations flipped, prepaid minutes looked up from the price bought."""
    spec = EASYENTRY_FEED
    entry, exit_, paid = _times(spec)
    parsed = raw.select(
        F.col("id").alias("transaction_id"),
        F.col("site_uuid").alias("_feed_site_key"),
        _null("string").alias("vrm"),
        F.col("ticket_number"),
        entry.alias("entry_timestamp"),
        exit_.alias("exit_timestamp"),
        paid.alias("transaction_time"),
        method_upper(F.col("payment_method")).alias("payment_method"),
        F.col("card_scheme"),
        F.col("discount_code"),
        F.col("product_id"),
        money_text(F.col("full_price")).alias("gross_charge"),
        money_text(F.col("discounted_price")).alias("discounted_gross"),
        (F.col("vat_pct").try_cast("decimal(10,4)") / 100).cast(RATE).alias("vat_rate"),
        money_text(F.col("tax_amount")).alias("vat_amount"),
        money_text(F.col("charged")).alias("amount_paid"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
        F.col("duration_mins").alias("_raw_duration"),
        *(F.col(c).alias(f"_raw_{c}") for c in ("site_name", "full_price", "discounted_price", "vat_pct", "charged")),
    )
    duration, outcome = repaired_duration(F.col("_raw_duration"), F.col("entry_timestamp"),
                                          F.col("exit_timestamp"), flip_negative=True)
    staged = parsed.withColumns({
        "duration_minutes": duration,
        "_duration_outcome": outcome,
        "discount_amount": (F.col("gross_charge") - F.col("discounted_gross")).cast(MONEY),
    }).withColumns(nets_from_gross(F.col("gross_charge"), F.col("discount_amount"),
                                   F.col("discounted_gross"), vat_rate))
    located = resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)
    bands = price_band_lookup(tariffs)
    priced = located.join(
        bands,
        (located["canonical_site_id"] == bands["_p_site"]) & (located["gross_charge"] == bands["_p_price"]),
        "left",
    )
    return priced.withColumn(
        "paid_duration_minutes",
        F.when(F.col("_site_type") == BARRIERLESS, F.col("_p_minutes")).cast("int"),
    ).drop("_p_site", "_p_price", "_p_band", "_p_minutes")


def conform_parktech(raw: DataFrame, sites: DataFrame) -> DataFrame:
    return to_transactions(cleanse_parktech(raw, sites))


def conform_vendpark(raw: DataFrame, sites: DataFrame) -> DataFrame:
    return to_transactions(cleanse_vendpark(raw, sites))


def conform_easyentry(raw: DataFrame, sites: DataFrame, tariffs: DataFrame) -> DataFrame:
    return to_transactions(cleanse_easyentry(raw, sites, tariffs))


def unify(*frames: DataFrame) -> DataFrame:
    """Bag union of conformed frames; no deduplication across providers.

    Conformed frames share one column order and type list (see
    :func:`to_transactions`), so the union is positional; differing column
    lists are rejected rather than silently misaligned.
    """
    first = frames[0].columns
    for f in frames[1:]:
        if f.columns != first:
            raise ValueError("conformed frames must share one column order")
    return reduce(DataFrame.union, frames)


# --------------------------------------------------------------------------
# Legacy generation: one charge column (paid after discount, incl. VAT)
# --------------------------------------------------------------------------

def cleanse_legacy_parktech(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Legacy ParkTech: deduped as the current feed; a missing charge is 0."""
    spec = PARKTECH_V1_FEED
    entry, exit_, _ = _times(spec)
    staged = dedupe_earliest(raw, spec).select(
        F.col("transaction_id"),
        F.col("site_id").alias("_feed_site_key"),
        entry.alias("entry_timestamp"),
        exit_.alias("exit_timestamp"),
        F.col("duration_minutes").try_cast("int").alias("duration_minutes"),
        F.col("vehicle_type"),
        method_with_sentinel(F.col("payment_method")).alias("payment_method"),
        F.col("card_scheme"),
        F.coalesce(to_money(F.col("charge_amount")), dec("0.00")).cast(MONEY).alias("charge_amount"),
        F.col("discount_code"), F.col("product_id"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
    )
    return resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)


def cleanse_legacy_vendpark(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Legacy VendPark: UK times, inverted exits voided, charge cast as is."""
    spec = VENDPARK_V1_FEED
    entry, exit_, _ = _times(spec)
    kept_exit = void_inverted_exit(entry, exit_)
    duration, _outcome = repaired_duration(F.col("stay_minutes"), entry, kept_exit, flip_negative=False)
    staged = raw.select(
        F.col("txn_ref").alias("transaction_id"),
        F.col("car_park_slug").alias("_feed_site_key"),
        entry.alias("entry_timestamp"),
        kept_exit.alias("exit_timestamp"),
        duration.alias("duration_minutes"),
        F.col("vehicle").alias("vehicle_type"),
        method_snake(F.col("payment_type")).alias("payment_method"),
        F.col("card_scheme"),
        to_money(F.col("amount_charged")).alias("charge_amount"),
        F.col("discount_code"), F.col("product_id"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
    )
    return resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)


def cleanse_legacy_easyentry(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Legacy EasyEntry: pound text parsed with its sign, durations repaired."""
    spec = EASYENTRY_V1_FEED
    entry, exit_, _ = _times(spec)
    duration, _outcome = repaired_duration(F.col("duration_mins"), entry, exit_, flip_negative=True)
    staged = raw.select(
        F.col("id").alias("transaction_id"),
        F.col("site_uuid").alias("_feed_site_key"),
        entry.alias("entry_timestamp"),
        exit_.alias("exit_timestamp"),
        duration.alias("duration_minutes"),
        F.col("vehicle_class").alias("vehicle_type"),
        method_upper(F.col("payment_method")).alias("payment_method"),
        F.col("card_scheme"),
        money_text(F.col("charge")).alias("charge_amount"),
        F.col("discount_code"), F.col("product_id"),
        F.col("psp"), F.col("acquirer"), F.col("psp_reference"),
        F.lit(spec.provider).alias("provider"),
        F.col("_ingested_at"), F.col("_source_file"),
    )
    return resolve_sites(staged, sites, "_feed_site_key", spec.site_map_key)


def legacy_conform_parktech(raw: DataFrame, sites: DataFrame) -> DataFrame:
    return to_legacy_transactions(cleanse_legacy_parktech(raw, sites))


def legacy_conform_vendpark(raw: DataFrame, sites: DataFrame) -> DataFrame:
    return to_legacy_transactions(cleanse_legacy_vendpark(raw, sites))


def legacy_conform_easyentry(raw: DataFrame, sites: DataFrame) -> DataFrame:
    return to_legacy_transactions(cleanse_legacy_easyentry(raw, sites))
