"""Landing, publishing and refresh jobs.

Jobs that write choose their output under the cluster-shared folder named by
``spark.checkpoint.dir`` (see :mod:`feedledger.session`), one fresh folder per
run, unless a :class:`~feedledger.sources.warehouse.Warehouse` is passed in.
Each layer is written once and the next layer reads the written table back,
so no lineage is recomputed and a lost executor only repeats its own stage.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import marts as m
from feedledger.operators import quality as q
from feedledger.operators.dimensions import bounded_broadcast
from feedledger.operators.merge import merge_transactions
from feedledger.plans.ledger import Ledger
from feedledger.session import pin_utc, run_dir
from feedledger.sources.csv_feeds import exact_headers, file_line_counts, read_raw_feed, write_feed_files
from feedledger.sources.feed_lines import ACCEPTED, accepted_rows, judged_lines
from feedledger.sources.months import NO_MONTH, MonthTable, months_of
from feedledger.sources.tables import REFERENCE_TABLES, Tables
from feedledger.sources.warehouse import Warehouse
from feedledger.specs import (
    CURRENT_FEEDS, LEGACY_FEEDS, SITE_MAP_COLUMNS, TRANSACTION_SCHEMA, FeedSpec, schema_ddl,
)

RAW, CONFORMED, REPORTING, AUDIT = "raw", "conformed", "reporting", "audit"
RAW_SITE_MAP = "raw_site_map"
#: The month that a transaction was paid in, as month_label writes it.
PAYMENT_MONTH = "date_format(transaction_time, 'yyyy-MM')"

CONFORMED_TABLES = {"PARKTECH": "conformed_parktech", "VENDPARK": "conformed_vendpark",
                    "EASYENTRY": "conformed_easyentry"}
LEGACY_CONFORMED_TABLES = {"PARKTECH": "conformed_parktech_v1", "VENDPARK": "conformed_vendpark_v1",
                           "EASYENTRY": "conformed_easyentry_v1"}
UNIFIED = "transactions"
LEGACY_UNIFIED = "transactions_v1"

MARTS = {
    "revenue_by_site": m.revenue_by_site,
    "revenue_by_acquirer": m.revenue_by_acquirer,
    "payment_method_breakdown": m.payment_method_breakdown,
    "discount_analysis": m.discount_analysis,
    "financial_summary": m.financial_summary,
    "monthly_summary": m.monthly_summary,
}
LEGACY_MARTS = {
    "legacy_revenue_by_site": m.legacy_revenue_by_site,
    "legacy_revenue_by_acquirer": m.legacy_revenue_by_acquirer,
    "legacy_payment_method_breakdown": m.legacy_payment_method_breakdown,
    "legacy_discount_analysis": m.legacy_discount_analysis,
    "legacy_monthly_summary": m.legacy_monthly_summary,
}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts(spark: SparkSession, rows) -> DataFrame:
    """Counts of several tables as one DataFrame, computed in one job."""
    return _union([df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count") for labels, df in rows])


# Inventory -----------------------------------------------------------------

INVENTORY_TABLES = tuple(s.table for s in CURRENT_FEEDS) + tuple(s.table for s in LEGACY_FEEDS) + REFERENCE_TABLES


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in every delivered table (repeats included), in one job."""
    tables = Tables(spark, folder)
    return _counts(spark, [({"table_name": t}, tables[t]) for t in INVENTORY_TABLES])


def load_audit_rows(tables: Tables) -> DataFrame:
    """Rows each delivered file contributed to each raw feed table, and when."""
    frames = []
    for spec in CURRENT_FEEDS + LEGACY_FEEDS:
        frames.append(tables[spec.table].groupBy("_source_file", "_ingested_at").agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.table).alias("table_name"), "_source_file", "_ingested_at", "rows"))
    return _union(frames)


def load_audit(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the row counts of files not recorded yet to the audit table and return it."""
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    rows = load_audit_rows(Tables(spark, folder))
    known = warehouse.table_if_any(AUDIT, "load_audit")
    if known is not None:
        key = ("table_name", "_source_file", "_ingested_at")
        known = known.select(*(F.col(k).alias(f"known_{k}") for k in key))
        rows = rows.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in key], "left_anti")
    warehouse.append(rows.withColumn("_audited_at", F.current_timestamp()), AUDIT, "load_audit")
    return warehouse.table(AUDIT, "load_audit").drop("_audited_at")


# CSV export and landing ----------------------------------------------------

def export_feeds(spark: SparkSession, tables: Tables, out_root: str, specs=CURRENT_FEEDS) -> DataFrame:
    """Write each feed as one headered CSV per delivered file name.

    Returns (table_name, file_name, line_count) read back from the files.
    """
    frames = []
    for spec in specs:
        path = f"{out_root}/{spec.file_prefix}"
        write_feed_files(tables[spec.table], spec.columns, path)
        frames.append(file_line_counts(spark, path, spec.columns).select(
            F.lit(spec.table).alias("table_name"), "file_name", "line_count"))
    return _union(frames)


def export_feed_csv(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or run_dir(spark, "export")
    return export_feeds(spark, Tables(spark, folder), out_root)


def land_feeds(spark: SparkSession, sources: Mapping[FeedSpec, str], site_map_path: str,
               warehouse: Warehouse) -> DataFrame:
    """Land each provider's file set and the site map as raw string tables.

    Files are validated against the declared column lists (header names and
    order, field counts); the first bad file fails the run.  Each row is
    stamped with its file name and the load time.  Returns
    (table_name, row_count, file_count) of the published raw tables.
    """
    pin_utc(spark)
    loaded_at = F.current_timestamp()
    published = []
    with exact_headers(spark):
        for spec, path in sources.items():
            df = read_raw_feed(spark, path, spec.columns).withColumn("_ingested_at", loaded_at)
            published.append((spec.raw_table, warehouse.publish(df, RAW, spec.raw_table)))
        sites = read_raw_feed(spark, site_map_path, SITE_MAP_COLUMNS).withColumn("_ingested_at", loaded_at)
        published.append((RAW_SITE_MAP, warehouse.publish(sites, RAW, RAW_SITE_MAP)))
    return _union([
        t.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
              F.count_distinct("_source_file").cast("long").alias("file_count"))
        .select(F.lit(name).alias("table_name"), "row_count", "file_count")
        for name, t in published
    ])


def land_good_lines(spark: SparkSession, sources: Mapping[FeedSpec, str], warehouse: Warehouse) -> DataFrame:
    """Land feed files without stopping at bad lines.

    Good lines become the raw tables.  Bad ones go to ``audit.rejected_lines``
    with their full text, file and reason, so they can be sent back or
    mended.  Returns (provider, _source_file, outcome, lines), counted from
    the written tables.
    """
    pin_utc(spark)
    loaded_at = F.current_timestamp()
    counts, rejected = [], []
    for spec, path in sources.items():
        judged = judged_lines(spark, path, spec.columns)
        landed = warehouse.publish(accepted_rows(judged, spec.columns).withColumn("_ingested_at", loaded_at), RAW, spec.raw_table)
        counts.append(landed.select(F.lit(spec.provider).alias("provider"), "_source_file", F.lit(ACCEPTED).alias("outcome")))
        rejected.append(judged.where(F.col("outcome") != ACCEPTED).select(
            F.lit(spec.provider).alias("provider"), "_source_file", "outcome", "line", loaded_at.alias("_ingested_at")))
    set_aside = warehouse.publish(_union(rejected), AUDIT, "rejected_lines")
    counts.append(set_aside.select("provider", "_source_file", "outcome"))
    return _union(counts).groupBy("provider", "_source_file", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def raw_tables_as_delivered(warehouse: Warehouse, specs=CURRENT_FEEDS) -> dict[str, DataFrame]:
    """Landed raw tables under the delivered table names, for a Ledger."""
    tables = {spec.table: warehouse.table(RAW, spec.raw_table) for spec in specs}
    tables["site_map"] = warehouse.table(RAW, RAW_SITE_MAP).select(*SITE_MAP_COLUMNS)
    return tables


# Conformed layer -------------------------------------------------------------

def publish_conformed(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    """Publish the three conformed provider tables, then their union.

    The union reads the three written tables back, so the conforming work
    (including the deduplication shuffle) runs once.
    """
    written = [
        warehouse.publish(ledger.parktech(), CONFORMED, CONFORMED_TABLES["PARKTECH"]),
        warehouse.publish(ledger.vendpark(), CONFORMED, CONFORMED_TABLES["VENDPARK"]),
        warehouse.publish(ledger.easyentry(), CONFORMED, CONFORMED_TABLES["EASYENTRY"]),
    ]
    return warehouse.publish(_union(written), CONFORMED, UNIFIED)


def publish_legacy_conformed(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    written = [
        warehouse.publish(ledger.legacy_parktech(), CONFORMED, LEGACY_CONFORMED_TABLES["PARKTECH"]),
        warehouse.publish(ledger.legacy_vendpark(), CONFORMED, LEGACY_CONFORMED_TABLES["VENDPARK"]),
        warehouse.publish(ledger.legacy_easyentry(), CONFORMED, LEGACY_CONFORMED_TABLES["EASYENTRY"]),
    ]
    return warehouse.publish(_union(written), CONFORMED, LEGACY_UNIFIED)


def conform_transactions(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    return publish_conformed(Ledger(spark, folder), warehouse)


def legacy_conform_transactions(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    return publish_legacy_conformed(Ledger(spark, folder), warehouse)


# Reporting layer -------------------------------------------------------------

def publish_marts(fact: DataFrame, warehouse: Warehouse, legacy: bool = False) -> DataFrame:
    """Build each mart from the published fact and publish it; (mart, row_count)."""
    reported = m.add_legacy_reporting_columns(fact) if legacy else m.add_reporting_columns(fact)
    marts = LEGACY_MARTS if legacy else MARTS
    written = [(name, warehouse.publish(build(reported), REPORTING, name)) for name, build in marts.items()]
    return _counts(fact.sparkSession, [({"mart": name}, t) for name, t in written])


def build_reporting_marts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the unified fact once, then the six marts built from it."""
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    fact = warehouse.publish(Ledger(spark, folder).transactions(), CONFORMED, UNIFIED)
    return publish_marts(fact, warehouse)


def legacy_build_reporting_marts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the unified legacy fact once, then the five legacy marts."""
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    fact = warehouse.publish(Ledger(spark, folder).legacy_transactions(), CONFORMED, LEGACY_UNIFIED)
    return publish_marts(fact, warehouse, legacy=True)


# Whole refresh ---------------------------------------------------------------

def refresh_from_raw(spark: SparkSession, reference_folder: str, warehouse: Warehouse) -> DataFrame:
    """Conform, check and report from the landed raw tables.

    Returns (layer, table_name, row_count) for the conformed and reporting
    tables.  The nine-rule quality report is computed on the fact and kept
    as ``audit.quality_report``.
    """
    ledger = Ledger(spark, reference_folder, tables=raw_tables_as_delivered(warehouse), landed=True)
    fact = publish_conformed(ledger, warehouse)
    warehouse.publish(q.quality_report(fact, q.current_rules()), AUDIT, "quality_report")
    marts = publish_marts(fact, warehouse)
    conformed = _counts(spark, [({"layer": CONFORMED, "table_name": name}, warehouse.table(CONFORMED, name))
                                for name in (*CONFORMED_TABLES.values(), UNIFIED)])
    return conformed.unionByName(marts.select(F.lit(REPORTING).alias("layer"),
                                              F.col("mart").alias("table_name"), "row_count"))


def refresh_landed(spark: SparkSession, site_map_path: str, reference_folder: str,
                   warehouse: Warehouse) -> DataFrame:
    """Re-land the site map and rebuild conformed and reporting tables from
    every raw row landed so far (after an incremental landing run)."""
    sites = read_raw_feed(spark, site_map_path, SITE_MAP_COLUMNS).withColumn("_ingested_at", F.current_timestamp())
    warehouse.publish(sites, RAW, RAW_SITE_MAP)
    return refresh_from_raw(spark, reference_folder, warehouse)


def run_ledger_refresh(spark: SparkSession, sources: Mapping[FeedSpec, str], site_map_path: str,
                       reference_folder: str, warehouse: Warehouse) -> DataFrame:
    """Land, conform, check and report in one repeatable run.

    Stages run in order and any failure stops the run before later stages.
    Publishes four raw, four conformed and six reporting tables, replacing
    earlier contents.  Returns (layer, table_name, row_count) for all fourteen.
    """
    pin_utc(spark)
    landed = land_feeds(spark, sources, site_map_path, warehouse)
    raw = landed.select(F.lit(RAW).alias("layer"), "table_name", "row_count")
    raw_rows = raw.collect()
    rest = refresh_from_raw(spark, reference_folder, warehouse)
    return spark.createDataFrame(raw_rows, raw.schema).unionByName(rest)


def publish_monthly_periods(spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
                            months: list[str] | None = None) -> DataFrame:
    """Publish the monthly summary in one partition per payment month.

    Only the requested months (all, by default) are summarised, in one job, and
    only their partitions are replaced.  A requested month that no longer has
    rows leaves the table; None stands for payments without a month.
    """
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    fact = Ledger(spark, folder).reported()
    wanted = None if months is None else {NO_MONTH if month is None else month for month in months}
    if wanted is not None:
        fact = fact.where(F.coalesce(F.expr(PAYMENT_MONTH), F.lit(NO_MONTH)).isin(*wanted))
    summary = m.monthly_summary(fact)
    table = MonthTable(spark, warehouse.path(REPORTING, "monthly_summary_by_month"), summary.dtypes, "month_label")
    if wanted is None:
        path = run_dir(spark, "months")
        summary.write.parquet(path)
        summary = spark.read.schema(summary.schema).parquet(path)
        wanted = months_of(table.with_month(summary)) | months_of(table.stored())
    table.replace(summary, wanted, run_dir(spark, "months"))
    return table.read()


# Late deliveries ---------------------------------------------------------------

# The time unit that one run covers; ``all`` puts every delivery into one run.
RUN_PERIODS = ("day", "month", "all")


def delivery_runs(tables: Tables, period: str = "month") -> list[tuple]:
    """Start and end of the runs that cover every delivery, in arrival order.

    A start or end of None leaves that side open.
    """
    if period == "all":
        return [(None, None)]
    start = F.date_trunc(period, F.col("_ingested_at"))
    starts = _union([tables[s.table].select(start.alias("start")) for s in CURRENT_FEEDS]).distinct()
    rows = starts.select(F.col("start").cast("string").alias("start"),
                         F.expr(f"cast(start + interval 1 {period} as string)").alias("end")).orderBy("start").collect()
    return [(r.start, r.end) for r in rows]


def delivered_between(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows loaded from ``start`` until before ``end``, as a range that reaches the scan."""
    if start is not None:
        df = df.where(F.col("_ingested_at") >= F.lit(start).cast("timestamp"))
    return df if end is None else df.where(F.col("_ingested_at") < F.lit(end).cast("timestamp"))


def upsert_deliveries(spark: SparkSession, folder: str, warehouse: Warehouse, runs: list[tuple]) -> DataFrame:
    """Merge each run's delivered rows into the stored fact, run after run.

    The fact is partitioned by payment month.  A run reads the keys of all
    months, but merges and rewrites only those that its rows, or the rows
    they compete with, belong to.  A run that is repeated changes nothing.
    """
    tables = Tables(spark, folder)
    reference = Ledger(spark, folder)
    fact = MonthTable(spark, warehouse.path(CONFORMED, "transactions_merged"), TRANSACTION_SCHEMA, PAYMENT_MONTH)
    keys = ["provider", "transaction_id"]
    for start, end in runs:
        delivered = {s.table: delivered_between(tables[s.table], start, end) for s in CURRENT_FEEDS}
        conformed = Ledger(spark, folder, tables=delivered, dimensions=reference).transactions()
        # Write the run's conformed delivery once; the merge reads it several times.
        path = run_dir(spark, "delivery")
        conformed.write.parquet(path)
        batch = spark.read.schema(schema_ddl(TRANSACTION_SCHEMA)).parquet(path)
        touched = bounded_broadcast(batch.select(*keys).distinct(), source=batch)
        months = months_of(fact.with_month(batch)) | months_of(fact.stored().join(touched, keys, "left_semi"))
        fact.replace(merge_transactions(fact.read(months), batch), months, run_dir(spark, "merge"))
    return fact.read()


def upsert_late_deliveries(spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
                           period: str = "month") -> DataFrame:
    """The fact after applying every delivery in arrival order, by key."""
    warehouse = warehouse or Warehouse(spark, run_dir(spark, "ledger"))
    return upsert_deliveries(spark, folder, warehouse, delivery_runs(Tables(spark, folder), period))
