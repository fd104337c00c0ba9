"""Reading the given Parquet tables of a delivery and of the stored star."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cubestar.spec import DIM_TABLES, FACT_LINES, FACT_STORE, META_FILES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# Session setting: how many partitions large scans are dealt into before row-wise work.
SCAN_PARTITIONS = "spark.cubestar.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the partitions that the session asks for, if it does.

    Worth setting where a table is stored as a few large row groups, which as few tasks
    would read and clean; tables in many files need no extra shuffle.
    """
    n = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(n)) if n else df


@dataclass
class Sources:
    """Lazy handles on every input table under one folder."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def meta_files(self) -> DataFrame:
        return self.table(META_FILES)

    @property
    def fact_lines(self) -> DataFrame:
        return spread(self.table(FACT_LINES))

    @property
    def fact_store(self) -> DataFrame:
        return spread(self.table(FACT_STORE))

    def dim(self, table: str) -> DataFrame:
        return self.table(table)

    def dims(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in DIM_TABLES}
