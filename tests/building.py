"""Helpers for building small test DataFrames and injecting failures between a job's writes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotloom import storage
from lotloom.sources.tables import SCHEMAS


class Crash(RuntimeError):
    """A failure raised deliberately by a test."""


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict], **defaults: object
) -> DataFrame:
    """Create a DataFrame for a factory table name or DDL schema. Omitted columns use ``defaults`` or null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        defaults | (row if isinstance(row, dict) else dict(zip(struct.names, row)))
        for row in rows
    ]
    assert all(set(record) <= set(struct.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, rows.select(*columns or "*").collect()))


@contextmanager
def crashing_after(writes: int) -> Iterator[None]:
    """Allow ``writes`` directories to be published, then fail the next one after staging but before commit."""
    original_publishing = storage.publishing
    remaining_writes = iter(range(writes))

    @contextmanager
    def publish_or_fail(
        spark: SparkSession, target: str, replaced: Sequence[str] = (), **options: bool
    ) -> Iterator[str]:
        with original_publishing(spark, target, replaced, **options) as staging_path:
            yield staging_path
            if "/alerts/" not in target and next(remaining_writes, None) is None:
                raise Crash(target)

    with mock.patch.object(storage, "publishing", publish_or_fail):
        yield


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry ``job`` until it completes, allowing one write per attempt. Return the number of failures."""
    for n_failures in range(50):
        try:
            with crashing_after(1):
                job()
            return n_failures
        except (Crash, StreamingQueryException) as error:
            assert Crash.__name__ in repr(error) + str(error)
    raise AssertionError("the job makes no progress between crashes")
