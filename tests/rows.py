"""Small hand-built feed rows for tests.

Every value here is made up for the tests: site keys, plates, references and
amounts only imitate the delivered formats.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedledger.specs import SITE_MAP_COLUMNS, FeedSpec, string_schema_ddl

LOADED = datetime(2026, 1, 5, 2, 0, tzinfo=timezone.utc)


def feed(spark: SparkSession, spec: FeedSpec, rows: list[dict], loaded=LOADED,
         source: str = "test/file_1.csv") -> DataFrame:
    """Raw feed rows: unspecified columns are NULL; lineage may be overridden per row."""
    ddl = string_schema_ddl(spec.columns) + ", _source_file string, _ingested_at timestamp"
    data = []
    for r in rows:
        data.append(tuple(r.get(c) for c in spec.columns)
                    + (r.get("_source_file", source), r.get("_ingested_at", loaded)))
    return spark.createDataFrame(data, ddl)


def site_map(spark: SparkSession, rows: list[dict]) -> DataFrame:
    ddl = string_schema_ddl(SITE_MAP_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in SITE_MAP_COLUMNS) for r in rows], ddl)


SITES = [
    {"canonical_site_id": "SITE-A", "site_name": "Alpha Multi-Storey", "city": "Testford",
     "capacity": " 200 ", "site_type": "barrier_anpr", "payment_type": "pay_on_exit", "parktech_id": "PT-1"},
    {"canonical_site_id": "SITE-B", "site_name": "Beta Retail ", "city": "Testford", "capacity": "100",
     "site_type": "barrier_anpr", "payment_type": "pay_on_exit", "vendpark_slug": "beta-retail"},
    {"canonical_site_id": "SITE-C", "site_name": "Gamma Lanes", "city": "Tëstby", "capacity": None,
     "site_type": "barrierless", "payment_type": "prepay", "open_hour": "8", "close_hour": "18",
     "easyentry_uuid": "uuid-c"},
    {"canonical_site_id": "SITE-D", "site_name": "Delta Long Stay", "city": "Testford", "capacity": "50",
     "site_type": "barrier_ticket", "payment_type": "pay_on_exit", "ticket_prefix": "DLS",
     "easyentry_uuid": "uuid-d"},
]


def tariffs(spark: SparkSession) -> DataFrame:
    prices = {"SITE-A": ["3.00", "5.00", "8.00", "11.00", "15.00", "22.00"],
              "SITE-B": ["2.50", "4.00", "6.00", "8.50", "12.00", "18.00"],
              "SITE-C": ["1.50", "2.50", "4.00", "5.50", "7.50", "11.00"],
              "SITE-D": ["2.00", "3.50", "5.00", "7.00", "9.00", "12.00"]}
    minutes = [60, 120, 240, 360, 720, 1440]
    rows = [(site, band + 1, minutes[band], p) for site, ps in prices.items() for band, p in enumerate(ps)]
    # A copied band row, as the delivered table may hold.
    rows.append(("SITE-A", 1, 60, "3.00"))
    return spark.createDataFrame(rows, "canonical_site_id string, band int, max_minutes int, price string") \
        .selectExpr("canonical_site_id", "band", "max_minutes", "cast(price as decimal(10,2)) as price")
