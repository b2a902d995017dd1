"""Reading the raw tables.

A *source* is either a folder holding one Parquet dataset per table
(``<source>/<name>.parquet``), ``None`` for tables registered in the session
catalog, or an existing :class:`Tables` holder.  A holder opened with
``cleaned=True`` reads tables written by the cleaning jobs, which every report
accepts in place of the raw ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressmetrics.sources.schemas import CLEANED_SCHEMAS, SCHEMAS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source: str | None, name: str,
               cleaned: bool = False) -> DataFrame:
    """Read one raw or cleaned table with its declared schema; a table without one as written."""
    if source is None:
        return spark.table(name)
    schema = (CLEANED_SCHEMAS if cleaned else SCHEMAS).get(name)
    if schema is None:
        return spark.read.parquet(table_path(source, name))
    return spark.read.schema(schema).parquet(table_path(source, name)).select(*schema.names)


class Tables:
    """Lazily loaded raw tables of one source, each read at most once per plan."""

    def __init__(self, spark: SparkSession, source: str | None,
                 overrides: dict[str, DataFrame] | None = None, cleaned: bool = False):
        self.spark = spark
        self.source = source
        self.cleaned = cleaned
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | None | Tables") -> "Tables":
        if isinstance(source, Tables):
            return source
        return cls(spark, source)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.source, name, self.cleaned)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this holder with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.source, frames, self.cleaned)

    @property
    def dim_city(self) -> DataFrame:
        return self.get("dim_city")

    @property
    def dim_ad_category(self) -> DataFrame:
        return self.get("dim_ad_category")

    @property
    def sales(self) -> DataFrame:
        return self.get("fact_print_sales")

    @property
    def ads(self) -> DataFrame:
        return self.get("fact_ad_revenue")

    @property
    def readiness(self) -> DataFrame:
        return self.get("fact_city_readiness")

    @property
    def pilot(self) -> DataFrame:
        return self.get("fact_digital_pilot")
