"""Reading relational databases through JDBC."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, length, lit

_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# SQL for a per-row random number between 0 and 1, for dialects where plain RAND() does not provide one.
_RANDOM_SQL_BY_DIALECT = {
    "derby": "RANDOM()",
    "oracle": "DBMS_RANDOM.VALUE",
    "postgresql": "RANDOM()",
    "sqlserver": "RAND(CHECKSUM(NEWID()))",
}
_LARGE_OBJECT_TYPES = (
    "BLOB",
    "CLOB",
    "NCLOB",
    "LONGVARBINARY",
    "LONGVARCHAR",
    "LONGNVARCHAR",
)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as user and password."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def options(self) -> dict[str, str]:
        return {**_JDBC_OPTIONS, **self.properties}

    def read(
        self, source: str, schema: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery with ``schema``. Each of ``predicates`` defines one partition."""
        options = {**self.options, "customSchema": schema}
        df = self.spark.read.jdbc(
            self.url,
            source,
            predicates=predicates and list(predicates),
            properties=options,
        )
        return _convert_time_zone(df, "UTC", self._machine_zone())

    def sample(
        self, table: str, column: str, dtype: str, sample_size: int
    ) -> DataFrame:
        """Sample about ``sample_size`` non-null values of ``column`` as ``dtype``. Sampling runs in the database."""
        from_clause = f"FROM {table} WHERE {quote_identifier(column)} IS NOT NULL"
        (count,) = self.read(
            f'(SELECT COUNT(*) AS "n" {from_clause}) counted', "n bigint"
        ).first()
        predicate = f"{_RANDOM_SQL_BY_DIALECT.get(self.url.split(':')[1], 'RAND()')} < {sample_size / max(count, 1):E}"
        return self.read(
            f"(SELECT {quote_identifier(column)} {from_clause} AND {predicate}) drawn",
            f"{column} {dtype}",
        )

    def sortable_columns(self, table: str) -> list[str]:
        """Return the table's column names, excluding LOB columns, which a database may be unable to compare."""
        lob_types = {
            getattr(self.spark._jvm.java.sql.Types, name)
            for name in _LARGE_OBJECT_TYPES
        }
        with closing(self.connect()) as connection:
            metadata = connection.prepareStatement(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            indices = range(1, metadata.getColumnCount() + 1)
            return [
                metadata.getColumnLabel(i)
                for i in indices
                if metadata.getColumnType(i) not in lob_types
            ]

    def connect(self) -> JavaObject:
        """Open a JDBC connection on the Spark driver, for statements that transfer no rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def for_writing(self, df: DataFrame) -> DataFrame:
        """Adjust ``timestamp_ntz`` columns so that a JDBC write stores their original wall-clock values."""
        return _convert_time_zone(df, self._machine_zone(), "UTC")

    def _machine_zone(self) -> str:
        return self.spark._jvm.java.util.TimeZone.getDefault().getID()


def _convert_time_zone(df: DataFrame, from_zone: str, to_zone: str) -> DataFrame:
    """Convert all ``timestamp_ntz`` columns from ``from_zone`` to ``to_zone``.

    Spark passes these values to JDBC as UTC, and JDBC renders them in the JVM's time zone. This undoes that shift.
    Timestamps in a daylight saving gap are preserved only if the JVM runs in UTC.
    """
    ntz_columns = (name for name, dtype in df.dtypes if dtype == "timestamp_ntz")
    return df.withColumns(
        {
            name: convert_timezone(lit(from_zone), lit(to_zone), name)
            for name in ntz_columns
        }
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def build_time_predicates(
    column: str, start: datetime, end: datetime, count: int
) -> list[str]:
    """Build ``count`` predicates that split ``[start, end)`` into equal intervals with no gaps or overlaps."""
    if count < 1:
        raise ValueError("at least one slice is needed")
    bounds = (start + (end - start) * index / count for index in range(count + 1))
    literals = (f"{{ts '{bound.isoformat(sep=' ')}'}}" for bound in bounds)
    return [
        f"{quote_identifier(column)} >= {low} AND {quote_identifier(column)} < {high}"
        for low, high in pairwise(literals)
    ]


def build_full_table_predicates(
    column: str, start: datetime, end: datetime, count: int
) -> list[str]:
    """Extend ``build_time_predicates`` with a catch-all for null and out-of-range values.

    ``[start, end)`` should cover most of the rows.
    """
    (in_range,) = build_time_predicates(column, start, end, 1)
    return [
        *build_time_predicates(column, start, end, count),
        f"({quote_identifier(column)} IS NULL OR NOT ({in_range}))",
    ]


def equals_exactly(column: str, value: str) -> Column:
    """Build a pushdown equality filter with an extra length check, since many databases ignore trailing spaces.

    It uses ``between`` because, given a plain equality, Spark would optimize the length check away.
    """
    return col(column).between(value, value) & (length(column) == len(value))
