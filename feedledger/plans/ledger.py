"""Wiring of delivered tables into the cleansed frames and facts.

A :class:`Ledger` reads one folder of delivered tables.  Dimensions are
typed, validated and size-checked once per ledger; the cleansed frames and
facts are lazy DataFrames that every job builds on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators import conform as cf
from feedledger.operators.dimensions import (
    bounded_broadcast, prepare_routes, prepare_schemes, prepare_sites, prepare_tariffs,
)
from feedledger.operators.marts import add_legacy_reporting_columns, add_reporting_columns
from feedledger.sources.tables import Tables


class Ledger:
    """Cleansed frames and facts over one folder of delivered tables."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None,
                 dimensions: Ledger | None = None, landed: bool = False, unique_ids: bool = False):
        """``tables`` replaces delivered tables by name (for example with one
        micro-batch); ``dimensions`` shares another ledger's already checked
        dimensions instead of checking them again.  In ``landed`` tables the
        load time depends on how arrivals were grouped, so no choice of a row
        follows it.  With ``unique_ids`` the ParkTech rows hold each id once
        already and are not deduplicated again."""
        self.landed = landed
        self.unique_ids = unique_ids
        self.spark = spark
        self.folder = folder
        self._tables = Tables(spark, folder)
        self._overrides = dict(tables or {})
        if dimensions is not None:
            for name in ("sites", "tariffs", "schemes", "routes"):
                self.__dict__[name] = getattr(dimensions, name)

    def table(self, name: str) -> DataFrame:
        """A delivered table, or a replacement given at construction."""
        if name in self._overrides:
            return self._overrides[name]
        return self._tables[name]

    # Dimensions ----------------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return prepare_sites(self.table("site_map"))

    @cached_property
    def tariffs(self) -> DataFrame:
        raw = self.table("tariff_bands")
        return bounded_broadcast(prepare_tariffs(raw), source=raw)

    @cached_property
    def schemes(self) -> DataFrame:
        raw = self.table("discount_schemes")
        return bounded_broadcast(prepare_schemes(raw), source=raw)

    @cached_property
    def routes(self) -> DataFrame:
        raw = self.table("processor_routes")
        return bounded_broadcast(prepare_routes(raw), source=raw)

    # Current generation ----------------------------------------------------
    def parktech_wide(self) -> DataFrame:
        return cf.cleanse_parktech(self.table("parktech_payments"), self.sites, by_load_time=not self.landed,
                                   unique_ids=self.unique_ids)

    def vendpark_wide(self) -> DataFrame:
        return cf.cleanse_vendpark(self.table("vendpark_payments"), self.sites)

    def easyentry_wide(self) -> DataFrame:
        return cf.cleanse_easyentry(self.table("easyentry_payments"), self.sites, self.tariffs)

    def parktech(self) -> DataFrame:
        return cf.to_transactions(self.parktech_wide())

    def vendpark(self) -> DataFrame:
        return cf.to_transactions(self.vendpark_wide())

    def easyentry(self) -> DataFrame:
        return cf.to_transactions(self.easyentry_wide())

    def transactions(self) -> DataFrame:
        """The unified 34-column fact: all three providers, bag union."""
        return cf.unify(self.parktech(), self.vendpark(), self.easyentry())

    def reported(self) -> DataFrame:
        """The fact with reporting date, effective stay and discount label."""
        return add_reporting_columns(self.transactions())

    # Legacy generation ---------------------------------------------------
    def legacy_parktech(self) -> DataFrame:
        return cf.legacy_conform_parktech(self.table("parktech_payments_v1"), self.sites)

    def legacy_vendpark(self) -> DataFrame:
        return cf.legacy_conform_vendpark(self.table("vendpark_payments_v1"), self.sites)

    def legacy_easyentry(self) -> DataFrame:
        return cf.legacy_conform_easyentry(self.table("easyentry_payments_v1"), self.sites)

    def legacy_transactions(self) -> DataFrame:
        return cf.unify(self.legacy_parktech(), self.legacy_vendpark(), self.legacy_easyentry())

    def legacy_reported(self) -> DataFrame:
        return add_legacy_reporting_columns(self.legacy_transactions())
