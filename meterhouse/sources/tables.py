"""Readers for the input tables, each stored as ``<table>.parquet`` in a data directory."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.sources import schemas
from meterhouse.sources.files import Location
from meterhouse.sources.spec import TableSpec


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from literals, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class RawTables:
    """The five raw tables, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Read the tables with their declared schemas, without validating the files."""
        return cls(lambda spec: read_table(spark, data_dir, spec))

    @classmethod
    def read_if_present(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Like ``read``, but treat missing tables as empty."""

        def open_table(spec: TableSpec) -> DataFrame:
            if Location(spark, table_path(data_dir, spec)).exists():
                return read_table(spark, data_dir, spec)
            return literal_table(spark, [], spec.schema)

        return cls(open_table)

    @classmethod
    def read_as_stored(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Infer column types from the files so that a build can detect schema drift."""
        return cls(
            lambda spec: spark.read.parquet(table_path(data_dir, spec)).select(
                *spec.columns
            )
        )

    def open(self, spec: TableSpec) -> DataFrame:
        """Return a table, reusing the file listing from its first access."""
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open_table(spec)
        return self._opened[spec.name]

    def reopened(self) -> "RawTables":
        """Return a new instance that picks up the tables' current files."""
        return RawTables(self._open_table)

    @property
    def requests(self) -> DataFrame:
        return self.open(schemas.API_REQUESTS)

    @property
    def users(self) -> DataFrame:
        return self.open(schemas.API_USERS)

    @property
    def models(self) -> DataFrame:
        return self.open(schemas.API_MODELS)

    @property
    def endpoints(self) -> DataFrame:
        return self.open(schemas.API_ENDPOINTS)

    @property
    def dates(self) -> DataFrame:
        return self.open(schemas.CALENDAR_DAYS)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by table name."""
        return {spec.name: self.open(spec) for spec in schemas.RAW_TABLES}
