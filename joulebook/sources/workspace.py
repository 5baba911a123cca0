"""Versioned storage for job outputs.

Each write goes to a new directory under the output's name and becomes visible through a numbered
commit file, which also stores its metadata. A table is read from its latest version, and a log from
all active versions. Readers therefore never see partial writes, a failed run leaves the previous
version active, and no job deletes data. Commits are looked up by number, so no directory listing is
needed however many there are. Each output must have only one writer process at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import islice
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from joulebook.operators.reshape import aliased_columns
from joulebook.operators.staging import (
    create_local_df,
    materialize_summary,
    make_writer,
)
from joulebook.sources import folders

# Number of same-level log parts that are compacted into one part at the next level.
MERGED_PARTS = 8

_commit_lock = Lock()


class PendingVersion(NamedTuple):
    """The output path and metadata of an uncommitted version."""

    path: str
    metadata: dict[str, Any]


class Workspace:
    """Versioned outputs stored under ``root``, or in scratch space if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_scratch = root is None
        self.root = (
            folders.new_scratch_path(spark) if root is None else str(root).rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return an output's directory."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output has been published."""
        return folders.exists(self.spark, self._commit_file(name, 1))

    def latest(self, name: str) -> str:
        """Return the path of an output's latest version."""
        return self.path(f"{name}/{self.metadata(name)['folder']}")

    def metadata(self, name: str) -> dict[str, Any]:
        """Return the commit metadata of an output's latest version."""
        if not (commit_no := self._last_number(name)):
            raise FileNotFoundError(f"No {name} has been published in {self.root}")
        return self._commit(name, commit_no)

    @contextmanager
    def new_version(self, name: str, **metadata: Any) -> Iterator[PendingVersion]:
        """Yield a pending version and commit it only if the block exits without an error."""
        folder = f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        version = PendingVersion(self.path(f"{name}/{folder}"), metadata)
        yield version
        with _commit_lock:
            commit_no = self._last_number(name) + 1
            publish_info = {
                "published_at": datetime.now(UTC).isoformat(),
                "folder": folder,
            }
            commit = (
                {"replaces_from": commit_no, "level": 0}
                | version.metadata
                | publish_info
            )
            commit_json = json.dumps(commit, indent=2, ensure_ascii=False)
            folders.write_text(
                self.spark, self._commit_file(name, commit_no), commit_json
            )

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Write a new table version or log part, and return the stored rows.

        The row count and the aggregates in ``measures`` are observed during the write, without an
        extra pass, and committed along with ``metadata``.
        """
        observation = Observation()
        observed = df.observe(
            observation, *aliased_columns({"rows": "count(1)", **(measures or {})})
        )
        with self.new_version(name, columns=len(df.columns), **metadata) as version:
            make_writer(observed).partitionBy(*partition_by).parquet(version.path)
            version.metadata.update(observation.get, schema=df.schema.json())
        return self.spark.read.schema(df.schema).parquet(version.path)

    def publish_report(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str],
        **metadata: Any,
    ) -> None:
        """Write a human-readable summary as sorted CSV, in a single file if the summary is small."""
        summary = materialize_summary(df)
        summary = (
            summary.coalesce(1).sortWithinPartitions(*order_by)
            if summary.isLocal()
            else summary.sort(*order_by)
        )
        with self.new_version(name, **metadata) as version:
            summary.write.csv(version.path, header=True, escape='"')

    def append(
        self, name: str, tables: Mapping[str, DataFrame], **metadata: Any
    ) -> None:
        """Append several tables to a log in a single commit, each in its own subfolder."""
        with self.new_version(name, **metadata) as version:
            for subfolder, table in tables.items():
                make_writer(table).parquet(f"{version.path}/{subfolder}")

    def merge_small_parts(
        self, name: str, schemas: Mapping[str, str], order_by: Sequence[str]
    ) -> None:
        """Compact the given tables of a log while its latest ``MERGED_PARTS`` parts share a level.

        After n commits, the log has O(log n) parts and each row has been rewritten O(log n) times.
        Compacted parts are sorted to enable data skipping on key lookups.
        """
        while (
            len(parts := list(islice(self._parts(name), MERGED_PARTS))) == MERGED_PARTS
        ):
            if len({part["level"] for part in parts}) > 1:
                return
            tables = {
                subfolder: self._read_parts(name, parts, schema, subfolder)
                for subfolder, schema in schemas.items()
            }
            self._replace(name, parts, tables, order_by)

    def rewrite_log(
        self, name: str, tables: Mapping[str, DataFrame], order_by: Sequence[str]
    ) -> None:
        """Replace all parts of a log with a single sorted part containing the given tables."""
        if parts := list(self._parts(name)):
            self._replace(name, parts, tables, order_by)

    def record(self, name: str, **metadata: Any) -> None:
        """Publish a metadata-only version."""
        with self.new_version(name) as version:
            version.metadata.update(metadata)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        commit = self.metadata(name)
        return self._read_parts(
            name, [commit], StructType.fromJson(json.loads(commit["schema"])), ""
        )

    def read_log(self, name: str, schema: str, subfolder: str = "") -> DataFrame:
        """Read all active parts of a log, or return an empty DataFrame if there are none."""
        return self._read_parts(name, list(self._parts(name)), schema, subfolder)

    def _read_parts(
        self, name: str, parts: Sequence[dict], schema: StructType | str, subfolder: str
    ) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], schema)
        paths = (self.path(f"{name}/{part['folder']}/{subfolder}") for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _replace(
        self,
        name: str,
        parts: Sequence[dict],
        tables: Mapping[str, DataFrame],
        order_by: Sequence[str],
    ) -> None:
        """Commit tables that supersede the latest parts, preserving the most recent part's custom metadata."""
        compaction_metadata = {
            "replaces_from": parts[-1]["replaces_from"],
            "level": parts[-1]["level"] + 1,
        }
        self.append(
            name,
            {subfolder: table.sort(*order_by) for subfolder, table in tables.items()},
            **parts[0] | compaction_metadata,
        )

    def _parts(self, name: str) -> Iterator[dict[str, Any]]:
        """Yield the log's commits that have not been superseded, newest first."""
        commit_no = self._last_number(name)
        while commit_no:
            yield (commit := self._commit(name, commit_no))
            commit_no = commit["replaces_from"] - 1

    def _last_number(self, name: str) -> int:
        """Find the latest commit number by exponential search, or return 0 if there are no commits."""

        def is_missing(commit_no: int) -> bool:
            return not folders.exists(self.spark, self._commit_file(name, commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit(self, name: str, commit_no: int) -> dict[str, Any]:
        return json.loads(
            folders.read_text(self.spark, self._commit_file(name, commit_no))
        )

    def _commit_file(self, name: str, commit_no: int) -> str:
        return self.path(f"{name}/_commits/{commit_no:08d}.json")
