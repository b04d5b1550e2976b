"""Tables that are co-bucketed on the same keys, so that they can be joined without a shuffle."""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotloom import storage
from lotloom.operators.skew import key_hash_in, detect_hot_keys
from lotloom.sinks.tables import conform_to_schema

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class CoBucketedTables:
    """The tables in ``schemas``, bucketed and sorted by ``keys`` under ``root`` and committed with a single rename.

    Spark only reads bucketing metadata from a catalog, so each session registers the tables on first read. A bucket
    is processed by one task and cannot be split. Hot keys with more than a bucket's share of the rows are therefore
    stored separately in unbucketed files and go through a regular join.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    schemas: Mapping[str, str]

    def replace(self, tables: Mapping[str, DataFrame], n_buckets: int) -> None:
        """Write a new version of all the tables. This is the only time the bucketed rows are shuffled."""
        hot_keys = [
            key
            for df in tables.values()
            for key in detect_hot_keys(df, self.keys, least_share=1 / n_buckets)
        ]
        is_hot = key_hash_in(self.keys, hot_keys)
        version = len(storage.child_names(self.spark, self.root)) + 1
        with storage.publishing(
            self.spark, f"{self.root}/edition={version:010d}"
        ) as staging_dir:
            for name, schema in self.schemas.items():
                df = conform_to_schema(tables[name], schema)
                self._write_buckets(
                    df.filter(~is_hot), f"{staging_dir}/{name}", n_buckets
                )
                if hot_keys:
                    df.filter(is_hot).write.parquet(f"{staging_dir}/{name}_heavy")
            layout = {"n_buckets": n_buckets, "has_heavy_keys": bool(hot_keys)}
            storage.write_text(
                self.spark, f"{staging_dir}/{_LAYOUT_FILE}", json.dumps(layout)
            )

    def per_key(self, combine: Callable[..., DataFrame]) -> DataFrame:
        """Call ``combine`` with the latest tables as keyword arguments. It must process each key independently."""
        if not (versions := storage.child_names(self.spark, self.root)):
            raise FileNotFoundError(f"no tables have been stored under {self.root}")
        folder = storage.qualify_path(self.spark, f"{self.root}/{versions[-1]}")
        layout = json.loads(storage.read_text(self.spark, f"{folder}/{_LAYOUT_FILE}"))
        result_df = combine(
            **{
                name: self._attach(folder, name, layout["n_buckets"])
                for name in self.schemas
            }
        )
        if not layout["has_heavy_keys"]:
            return result_df
        return result_df.unionByName(
            combine(**{name: self._heavy_rows(folder, name) for name in self.schemas})
        )

    def _write_buckets(self, df: DataFrame, path: str, n_buckets: int) -> None:
        writer = (
            df.repartition(n_buckets, *self.keys)
            .write.bucketBy(n_buckets, *self.keys)
            .sortBy(*self.keys)
        )
        staging_table = f"draft_{uuid.uuid4().hex}"
        writer.saveAsTable(
            staging_table, "parquet", path=storage.qualify_path(self.spark, path)
        )
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _attach(self, folder: str, name: str, n_buckets: int) -> DataFrame:
        table = f"{name}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        keys = ", ".join(self.keys)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({self.schemas[name]}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets} BUCKETS LOCATION :location""",
            args={"location": f"{folder}/{name}"},
        )
        return self.spark.table(table).hint("merge")

    def _heavy_rows(self, folder: str, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{folder}/{name}_heavy"
        )
