"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and is committed once Spark writes the ``_SUCCESS`` marker. Rewriting a batch
overwrites that directory, which makes retried loads and micro-batches idempotent.

Once a level has enough directories, they are compacted into one directory at the next level. The path
``level=1/after=99/batch=119`` means that the directory holds batches up to 119, and that higher levels held
batches up to 99 when it was written. Readers therefore list and open only a few directories per level, regardless
of the table's age. Compaction inputs are never read again; cleanup is left to the storage retention policy.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, regexp_extract, row_number
from pyspark.sql.types import StructType

from staypower.session import get_shuffle_partitions
from staypower.sources.files import absolute_path, glob_paths, write_parquet
from staypower.sources.tables import create_local_df

# Maximum number of keys to push down to a scan, which then skips files and pages that contain none of them.
MAX_PUSHED_KEYS = 200


class _CompactionLevel(NamedTuple):
    """A compaction level's current path and the last batch ID in each of its directories."""

    path: str
    batches: list[int]

    def folders(self, before: int | None = None) -> list[str]:
        return [
            f"{self.path}/batch={batch_id}"
            for batch_id in self.batches
            if before is None or batch_id < before
        ]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the union of all its batches."""

    spark: SparkSession
    path: str
    schema: str
    compact_every: int = field(default=20, kw_only=True)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max(
            (batch_id for level in self._levels() for batch_id in level.batches),
            default=None,
        )

    def folders(self, before: int | None = None) -> list[str]:
        """List the table's directories, oldest first. Pass the latest batch ID as `before` to exclude that batch."""
        return [
            folder
            for level in reversed(self._levels())
            for folder in level.folders(before)
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the directories returned by `folders(before)`."""
        return self._read(self.folders(before))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` as a batch and read it back. `batch_id` must be at least the latest committed ID."""
        levels = self._levels()
        if any(
            batch_id < committed_id
            for level in levels
            for committed_id in level.batches
        ):
            raise ValueError(f"{self.path} has later batches than {batch_id} already")
        # Compact only earlier batches, since this one may be retried.
        for level_no in range(len(levels) - 1):
            if (
                len(to_compact := levels[level_no].folders(batch_id))
                >= self.compact_every
            ):
                self._merge(
                    to_compact,
                    f"{levels[level_no + 1].path}/batch={levels[level_no].batches[len(to_compact) - 1]}",
                )
                levels = self._levels()
        return self._write(df, f"{levels[0].path}/batch={batch_id}")

    def _levels(self) -> list[_CompactionLevel]:
        """List all compaction levels from 0 upwards, ending with an empty level."""
        top_level = (
            max(
                map(
                    _parse_partition_value,
                    glob_paths(self.spark, f"{self.path}/level=*"),
                ),
                default=-1,
            )
            + 1
        )
        levels, last_compacted = [], "start"
        for level_no in range(top_level, -1, -1):
            path = f"{self.path}/level={level_no}/after={last_compacted}"
            markers = (
                glob_paths(self.spark, f"{path}/batch=*/_SUCCESS")
                if level_no < top_level
                else []
            )
            levels.append(
                _CompactionLevel(
                    path,
                    sorted(
                        _parse_partition_value(marker.removesuffix("/_SUCCESS"))
                        for marker in markers
                    ),
                )
            )
            last_compacted = max(levels[-1].batches, default=last_compacted)
        return levels[::-1]

    def _read(self, folders: Sequence[str], **options: str) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).options(**options).parquet(*folders)

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        return write_parquet(df, folder)

    def _merge(self, folders: Sequence[str], target_path: str) -> None:
        self._write(self._read(folders), target_path)


@dataclass(frozen=True)
class BucketedTable(AppendTable):
    """An append-only table that is bucketed and sorted by all its columns.

    Joins on those columns don't shuffle the table, and point lookups avoid a full scan.
    """

    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: str) -> Self:
        """Open the table with the bucket count stored in its path, or one bucket per shuffle partition if it is new."""
        existing_paths = glob_paths(spark, f"{path}/buckets=*")
        num_buckets = (
            _parse_partition_value(existing_paths[0])
            if existing_paths
            else get_shuffle_partitions(spark)
        )
        return cls(
            spark,
            absolute_path(spark, f"{path}/buckets={num_buckets}"),
            schema,
            num_buckets,
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing, for a join or to append one file per bucket."""
        return df.repartition(self.buckets, *df.columns)

    def read(self, before: int | None = None) -> DataFrame:
        if not (folders := self.folders(before)):
            return self._read([])
        bucket_spec = f"CLUSTERED BY ({', '.join(StructType.fromDDL(self.schema).names)}) INTO {self.buckets} BUCKETS"
        with self._catalog_entry() as name:
            sql_args = {"folders": build_glob_pattern(self.path, folders)}
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_spec} LOCATION :folders",
                sql_args,
            )
            return self.spark.table(name)

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the rows matching `df`, with bucket pruning and predicate pushdown if it has few keys."""
        predicate = key_filter(df, df.columns[0])
        if predicate is None:
            return self.read(before)
        bucket_ids = (
            df.select(pmod(F.hash(*df.columns), lit(self.buckets))).distinct().collect()
        )
        file_glob = (
            "*_{" + ",".join(f"{bucket_id:05d}" for (bucket_id,) in bucket_ids) + "}.*"
        )
        return self._read(
            self.folders(before) if bucket_ids else [], pathGlobFilter=file_glob
        ).where(predicate)

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        with self._catalog_entry() as name:
            writer = df.write.bucketBy(self.buckets, df.columns).sortBy(df.columns)
            writer.saveAsTable(name, "parquet", "overwrite", path=folder)
        return self._read([folder])

    def _merge(self, folders: Sequence[str], target_path: str) -> None:
        self._write(self.aligned(self._read(folders)), target_path)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        # Spark keeps bucketing metadata only in the catalog. The table is external, so dropping it keeps the files.
        name = f"staypower_buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with the latest row for each `key`. Each batch writes only the changed rows."""

    key: str

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have unique keys. Batches must arrive in ascending order."""
        self.append(df, batch_id)

    def last_changes(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        return self._read(self.folders()[-1:])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        base_df = super()._read(folders[:1])
        if len(folders) <= 1:
            return base_df
        batch_id = regexp_extract("_metadata.file_path", r"batch=(\d+)/[^/]+$", 1).cast(
            "bigint"
        )
        changes_df = super()._read(folders[1:]).withColumn("changed_in", batch_id)
        row_num = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("changed_in"))
        )
        latest_df = (
            changes_df.withColumn("age", row_num)
            .where("age = 1")
            .select(base_df.columns)
        )
        return latest_df.unionByName(
            base_df.join(changes_df.select(self.key), self.key, "anti")
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        return write_parquet(df.sortWithinPartitions(self.key), folder)


def key_filter(df: DataFrame, key: str) -> Column | None:
    """Build a predicate matching every integer `key` in `df`, or return None if there are too many to push down."""
    keys = df.select(key).distinct().take(MAX_PUSHED_KEYS + 1)
    if len(keys) > MAX_PUSHED_KEYS:
        return None
    # Parquet checks each equality against its statistics, but only the min and max of a long IN list.
    return expr(" OR ".join(f"{key} = {value:d}" for (value,) in keys) or "false")


def build_glob_pattern(root: str, folders: Sequence[str]) -> str:
    """Build a single glob pattern matching `folders` under `root`, for use as a table location."""
    if len(folders) == 1:
        return folders[0]
    return (
        root
        + "/{"
        + ",".join(folder.removeprefix(f"{root}/") for folder in folders)
        + "}"
    )


def _parse_partition_value(path: str) -> int:
    return int(path.rpartition("=")[2])
