"""Job outputs stored as numbered, immutable versions.

A run writes its tables to `<output>/v<N>/`, then commits by writing a manifest. Readers use the highest
version that has a manifest, so a rerun supersedes the previous result atomically and incomplete runs
are never visible. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.functions.columns import quoted
from tillwise.session import run_concurrently
from tillwise.sources.buckets import BucketSpec
from tillwise.sources.delimited import read_written_csv, write_csv_table
from tillwise.sources.files import Location

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


@dataclass
class Version:
    """The output tables and reported metadata (`facts`) of a single run."""

    spark: SparkSession
    path: str
    tables: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def file(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        sort_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Write a table as `parquet`, `csv` or `json` and read it back.

        With `sort_by`, Parquet files are sorted and use small pages so that lookups can skip pages.
        """
        if format == "csv":
            write_csv_table(df, f"{self.path}/{name}")
        else:
            writer = df.write
            if sort_by:
                writer = df.sortWithinPartitions(*partition_by, *sort_by).write.options(
                    **_SMALL_PAGE_OPTIONS
                )
            writer.save(
                f"{self.path}/{name}", format, partitionBy=list(partition_by) or None
            )
        self.tables[name] = {"format": format, "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_bucketed(
        self, name: str, df: DataFrame, buckets: BucketSpec
    ) -> DataFrame:
        """Write a table as bucketed Parquet and read it back."""
        buckets.write(df, f"{self.path}/{name}")
        self.tables[name] = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "buckets": asdict(buckets),
        }
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], format: str = "parquet"
    ) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, name, df, format) for name, df in tables.items()],
        )

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(
                f"{self.path} holds {sorted(self.tables)}, not {name!r}"
            )
        format = self.tables[name]["format"]
        schema = StructType.fromJson(self.tables[name]["schema"])
        if buckets := self.tables[name].get("buckets"):
            return BucketSpec(**buckets).read(self.spark, f"{self.path}/{name}", schema)
        if format == "csv":
            return read_written_csv(self.spark, f"{self.path}/{name}", schema)
        df = self.spark.read.load(f"{self.path}/{name}", format, schema)
        return df.selectExpr(*map(quoted, schema.names))


@dataclass
class Output:
    """A versioned output directory."""

    spark: SparkSession
    root: str
    prefix: str = "v"
    _last_claimed: int = field(default=0, init=False)

    def versions(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if version := self._load(f"{self.prefix}{number}"):
                yield version

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def open(self, name: str | None = None) -> Version:
        """Return the named version, or the latest if no name is given."""
        version = self._load(name) if name else self.latest()
        if version is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete {name or 'version'}"
            )
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Reserve the next version and commit it if the context exits without an error."""
        number = (self._last_claimed or max(self._numbers(), default=0)) + 1
        while not Location(
            self.spark, f"{self.root}/{self.prefix}{number}/_started"
        ).claim():
            number += 1
        self._last_claimed = number
        version = Version(self.spark, f"{self.root}/{self.prefix}{number}")
        yield version
        version.file(MANIFEST).write_json(
            {"facts": version.facts, "tables": version.tables}
        )
        log.info("Published %s: %s", version.path, version.facts)

    def _numbers(self) -> list[int]:
        pattern = re.compile(re.escape(self.prefix) + r"(\d+)")
        matches = map(pattern.fullmatch, Location(self.spark, self.root).children())
        return [int(match[1]) for match in matches if match]

    def _load(self, name: str) -> Version | None:
        manifest = Location(self.spark, f"{self.root}/{name}/{MANIFEST}")
        if not manifest.exists():
            return None
        return Version(self.spark, f"{self.root}/{name}", **manifest.read_json())
