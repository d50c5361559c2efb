"""Published tables: one catalog namespace per layer, data under one root.

Layers are ``raw``, ``conformed`` and ``reporting`` (plus ``audit``).  A
publish replaces the table's data and schema, so running a job twice leaves
the same tables.  The storage format is a parameter (Parquet by default; a
table format with transactions, such as Delta, can be named instead).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Published tables are read far oftener than written, and take up most of the disk.
COMPRESSION = "zstd"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        name = f"{self.prefix}{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.root}/{layer}'")
        return name

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace table ``layer.name`` with ``df``; return the published table."""
        ns = self.namespace(layer)
        writer = (df.write.format(self.fmt).option("compression", COMPRESSION)
                  .option("path", self.path(layer, name)).mode("overwrite"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"`{ns}`.`{name}`")
        return self.table(layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``; keep all others."""
        (df.write.format(self.fmt).partitionBy(*partition_by)
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .save(self.path(layer, name)))

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a path table (audit logs)."""
        df.write.format(self.fmt).mode("append").save(self.path(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, name))

    def table_if_any(self, layer: str, name: str) -> DataFrame | None:
        """The table, or None before anything was written to it."""
        try:
            return self.table(layer, name)
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return None

    def row_count(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
