"""Reading the delivered tables.

A *folder* holds one Parquet table per name (``<folder>/<name>.parquet``):
the six provider feeds as raw string tables with lineage, and the four
reference tables (site map, tariff bands, discount schemes, processor routes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedledger.session import pin_utc
from feedledger.specs import delivered_schemas

DELIVERED = delivered_schemas()

REFERENCE_TABLES = ("site_map", "tariff_bands", "discount_schemes", "processor_routes")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table, read lazily so filters and projections push down.

    Tables with a declared layout are read with it (no footer inference).
    """
    pin_utc(spark)
    declared = DELIVERED.get(name)
    reader = spark.read.schema(declared) if declared else spark.read
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to every table in one folder, by attribute or name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._read: dict[str, DataFrame] = {}
        pin_utc(spark)

    def __getitem__(self, name: str) -> DataFrame:
        # One read (file listing and footer schema) per table per instance.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
