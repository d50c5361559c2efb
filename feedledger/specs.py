"""Provider feed descriptions and the canonical schemas.

Each provider is described once, as data.  The conforming code reads these
specs instead of hard-coding one long function per provider.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Standard UK VAT rate; gross amounts are net * (1 + VAT_RATE).
VAT_RATE = Decimal("0.20")

# Timestamp patterns the feeds use.  The trailing Z is a literal; values are UTC.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
UK_MINUTE_PATTERN = "dd/MM/yyyy HH:mm"

PARKTECH = "PARKTECH"
VENDPARK = "VENDPARK"
EASYENTRY = "EASYENTRY"
PROVIDERS = (PARKTECH, VENDPARK, EASYENTRY)

# Lineage columns every raw table carries after its feed columns.
LINEAGE_COLUMNS = ("_source_file", "_ingested_at")

# Feed columns in delivered file order (current generation).
PARKTECH_COLUMNS = (
    "transaction_id", "site_id", "site_name", "vrm", "entry_timestamp",
    "exit_timestamp", "transaction_time", "duration_minutes", "payment_method",
    "card_scheme", "gross_charge", "discount_code", "product_id",
    "discount_amount", "discounted_charge", "vat_rate", "vat_amount",
    "amount_paid", "psp", "acquirer", "psp_reference",
)
VENDPARK_COLUMNS = (
    "car_park_slug", "car_park_name", "txn_ref", "vrm", "arrival", "departure",
    "transaction_time", "stay_minutes", "payment_type", "card_scheme",
    "net_charge", "discount_code", "product_id", "discounted_net", "vat_rate",
    "vat_amount", "amount_paid", "psp", "acquirer", "psp_reference",
)
EASYENTRY_COLUMNS = (
    "site_uuid", "site_name", "id", "ticket_number", "entry_time", "exit_time",
    "transaction_time", "duration_mins", "payment_method", "card_scheme",
    "full_price", "discount_code", "product_id", "discounted_price", "vat_pct",
    "tax_amount", "charged", "psp", "acquirer", "psp_reference",
)

# Legacy generation: one charge column and a vehicle type.
PARKTECH_V1_COLUMNS = (
    "transaction_id", "site_id", "site_name", "entry_timestamp", "exit_timestamp",
    "duration_minutes", "vehicle_type", "payment_method", "card_scheme",
    "charge_amount", "discount_code", "product_id", "psp", "acquirer",
    "psp_reference",
)
VENDPARK_V1_COLUMNS = (
    "txn_ref", "car_park_slug", "car_park_name", "arrival", "departure",
    "stay_minutes", "vehicle", "payment_type", "card_scheme", "amount_charged",
    "discount_code", "product_id", "psp", "acquirer", "psp_reference",
)
EASYENTRY_V1_COLUMNS = (
    "id", "site_uuid", "site_name", "entry_time", "exit_time", "duration_mins",
    "vehicle_class", "payment_method", "card_scheme", "charge", "discount_code",
    "product_id", "psp", "acquirer", "psp_reference",
)

SITE_MAP_COLUMNS = (
    "canonical_site_id", "site_name", "city", "capacity", "site_type",
    "payment_type", "open_hour", "close_hour", "ticket_prefix", "parktech_id",
    "vendpark_slug", "easyentry_uuid",
)
SITE_KEY_COLUMNS = ("parktech_id", "vendpark_slug", "easyentry_uuid")


@dataclass(frozen=True)
class FeedSpec:
    """How one provider delivers one generation of its feed."""

    provider: str
    table: str                # delivered table / file-set name
    raw_table: str            # landed raw table name
    columns: tuple[str, ...]  # feed columns in file order
    id_column: str            # becomes transaction_id
    site_key: str             # feed column holding the provider's site key
    site_map_key: str         # site_map column the key matches
    method_column: str        # raw payment method column
    time_pattern: str
    entry_column: str
    exit_column: str
    time_column: str | None   # payment time (legacy feeds have none)
    duration_column: str
    file_prefix: str          # folder the provider's files are delivered to

    @property
    def time_columns(self) -> tuple[str, ...]:
        cols = (self.entry_column, self.exit_column, self.time_column)
        return tuple(c for c in cols if c is not None)


PARKTECH_FEED = FeedSpec(
    PARKTECH, "parktech_payments", "raw_parktech", PARKTECH_COLUMNS,
    "transaction_id", "site_id", "parktech_id", "payment_method",
    ISO_UTC_PATTERN, "entry_timestamp", "exit_timestamp", "transaction_time",
    "duration_minutes", "parktech",
)
VENDPARK_FEED = FeedSpec(
    VENDPARK, "vendpark_payments", "raw_vendpark", VENDPARK_COLUMNS,
    "txn_ref", "car_park_slug", "vendpark_slug", "payment_type",
    UK_MINUTE_PATTERN, "arrival", "departure", "transaction_time",
    "stay_minutes", "vendpark",
)
EASYENTRY_FEED = FeedSpec(
    EASYENTRY, "easyentry_payments", "raw_easyentry", EASYENTRY_COLUMNS,
    "id", "site_uuid", "easyentry_uuid", "payment_method",
    ISO_UTC_PATTERN, "entry_time", "exit_time", "transaction_time",
    "duration_mins", "easyentry",
)
PARKTECH_V1_FEED = FeedSpec(
    PARKTECH, "parktech_payments_v1", "raw_parktech_v1", PARKTECH_V1_COLUMNS,
    "transaction_id", "site_id", "parktech_id", "payment_method",
    ISO_UTC_PATTERN, "entry_timestamp", "exit_timestamp", None,
    "duration_minutes", "parktech",
)
VENDPARK_V1_FEED = FeedSpec(
    VENDPARK, "vendpark_payments_v1", "raw_vendpark_v1", VENDPARK_V1_COLUMNS,
    "txn_ref", "car_park_slug", "vendpark_slug", "payment_type",
    UK_MINUTE_PATTERN, "arrival", "departure", None,
    "stay_minutes", "vendpark",
)
EASYENTRY_V1_FEED = FeedSpec(
    EASYENTRY, "easyentry_payments_v1", "raw_easyentry_v1", EASYENTRY_V1_COLUMNS,
    "id", "site_uuid", "easyentry_uuid", "payment_method",
    ISO_UTC_PATTERN, "entry_time", "exit_time", None,
    "duration_mins", "easyentry",
)

CURRENT_FEEDS = (PARKTECH_FEED, VENDPARK_FEED, EASYENTRY_FEED)
LEGACY_FEEDS = (PARKTECH_V1_FEED, VENDPARK_V1_FEED, EASYENTRY_V1_FEED)

MONEY = "decimal(12,2)"
RATE = "decimal(5,4)"
ONE_PLACE = "decimal(10,1)"

# The canonical transaction (current generation), in column order.
TRANSACTION_SCHEMA = (
    ("transaction_id", "string"), ("canonical_site_id", "string"),
    ("site_name", "string"), ("city", "string"), ("capacity", "int"),
    ("site_type", "string"), ("payment_type", "string"), ("vrm", "string"),
    ("ticket_number", "string"), ("entry_timestamp", "timestamp"),
    ("exit_timestamp", "timestamp"), ("transaction_time", "timestamp"),
    ("duration_minutes", "int"), ("paid_duration_minutes", "int"),
    ("payment_method", "string"), ("card_scheme", "string"),
    ("gross_charge", MONEY), ("discount_code", "string"),
    ("product_id", "string"), ("discount_amount", MONEY),
    ("discounted_gross", MONEY), ("vat_rate", RATE), ("vat_amount", MONEY),
    ("net_charge", MONEY), ("net_discount_amount", MONEY),
    ("net_amount_paid", MONEY), ("amount_paid", MONEY), ("psp", "string"),
    ("acquirer", "string"), ("psp_reference", "string"), ("provider", "string"),
    ("_ingested_at", "timestamp"), ("_source_file", "string"),
    ("_cleansed_at", "timestamp"),
)

# The nine money and rate columns that are unknown together when gross is.
FINANCIAL_COLUMNS = (
    "gross_charge", "discount_amount", "discounted_gross", "vat_rate",
    "vat_amount", "net_charge", "net_discount_amount", "net_amount_paid",
    "amount_paid",
)

# The legacy canonical transaction, in column order.
LEGACY_TRANSACTION_SCHEMA = (
    ("transaction_id", "string"), ("canonical_site_id", "string"),
    ("site_name", "string"), ("city", "string"), ("capacity", "int"),
    ("entry_timestamp", "timestamp"), ("exit_timestamp", "timestamp"),
    ("duration_minutes", "int"), ("vehicle_type", "string"),
    ("payment_method", "string"), ("card_scheme", "string"),
    ("charge_amount", MONEY), ("discount_code", "string"),
    ("product_id", "string"), ("psp", "string"), ("acquirer", "string"),
    ("psp_reference", "string"), ("provider", "string"),
    ("_ingested_at", "timestamp"), ("_source_file", "string"),
    ("_cleansed_at", "timestamp"),
)

# Typical stay, in minutes, for each of the six prepaid bands.
PREPAY_TYPICAL_MINUTES = {1: 45, 2: 90, 3: 180, 4: 300, 5: 540, 6: 1080}
# Stay assumed when the band bought cannot be identified.
PREPAY_DEFAULT_MINUTES = 90


def _feed_ddl(columns) -> str:
    return string_schema_ddl(columns) + ", `_source_file` string, `_ingested_at` timestamp"


def delivered_schemas() -> dict[str, str]:
    """Declared schemas of the delivered tables, by table name.

    Tables are read with these instead of inferring a schema from file
    footers: the layout is what each provider agreed to deliver, and a file that
    departs from it fails the read rather than silently changing types.
    """
    schemas = {spec.table: _feed_ddl(spec.columns) for spec in (*CURRENT_FEEDS, *LEGACY_FEEDS)}
    schemas.update({
        "site_map": string_schema_ddl(SITE_MAP_COLUMNS),
        "tariff_bands": "canonical_site_id string, band int, max_minutes int, price decimal(10,2)",
        "discount_schemes": ("discount_code string, product_id string, kind string, percent_off decimal(5,4), "
                             "free_minutes int, badge_vehicle string"),
        "processor_routes": "provider string, card_class string, psp string, acquirer string",
    })
    return schemas


def schema_ddl(schema) -> str:
    """A (name, type) list as a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema)


def string_schema_ddl(columns) -> str:
    """A DDL string declaring every column as a nullable string."""
    return ", ".join(f"`{c}` string" for c in columns)
