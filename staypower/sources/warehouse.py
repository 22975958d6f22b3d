"""Storage backends for published tables: the session catalog, or a SQL database accessed through JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staypower.functions.numbers import MONEY_TOTAL_TYPE
from staypower.session import materialize
from staypower.sources.batches import AppendTable, build_glob_pattern
from staypower.sources.files import absolute_path, glob_paths
from staypower.sources.tables import create_local_df

SETTINGS_PREFIX = "spark.staypower.warehouse."
BATCH_COLUMN = "stream_batch"

# Some databases cap precision at 31 digits, and Spark would fit a wider decimal by dropping its fractional digits.
_SQL_MONEY_TOTAL = "decimal(31,3)"


class Warehouse(Protocol):
    """Interface for publishing and reading named tables."""

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back."""

    def replace_view(self, name: str, query: str, source: str) -> DataFrame:
        """Create or replace a view from a Spark SQL `query` that references the table `source` as ``{source}``."""

    def reset_batch_table(self, name: str, schema: str) -> None:
        """Drop and recreate an empty table for `put_batch`, with `schema` plus a batch ID column."""

    def put_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, replacing any earlier attempt with the same batch ID."""

    def append_load(self, name: str, df: DataFrame) -> None:
        """Atomically append rows to a table created by `replace_table`."""

    def load_count(self, name: str) -> int:
        """Return the number of loads appended to a table since it was last replaced."""


def get_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the warehouse configured by the session's ``spark.staypower.warehouse.*`` settings.

    If ``jdbc.url`` is set, use that database and pass every ``jdbc.*`` setting (user, password and so on)
    as a JDBC option. Otherwise use the session catalog, with tables in ``database`` or the current database
    and files under `location`.
    """
    prefix = f"{SETTINGS_PREFIX}jdbc."
    options = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if "url" in options:
        return JdbcWarehouse(spark, options)
    return CatalogWarehouse(spark, location)


class CatalogWarehouse(Warehouse):
    """External Parquet tables under `location`, registered in the session catalog.

    Tables are created in `database`, falling back to the configured database and then the current one.

    A table is replaced by writing a new version alongside it and updating the catalog only once the write
    completes. Superseded versions are left to the storage retention policy, so in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        database_name = database or spark.conf.get(f"{SETTINGS_PREFIX}database", None)
        if database_name:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database_name)}"
            )
        self._spark = spark
        self._location = absolute_path(spark, location)
        self._database = database_name or spark.catalog.currentDatabase()

    def register(self, name: str, path: str) -> None:
        """Register existing Parquet files as the external table `name`, without copying them."""
        catalog = self._spark.catalog
        qualified_name = self._qualified(name)
        if self._kind(name) == "MANAGED":
            raise FileExistsError(
                f"{qualified_name} is a managed table, whose data would be lost; choose another database"
            )
        self._drop(name)
        catalog.createTable(qualified_name, absolute_path(self._spark, path), "parquet")
        if glob_paths(self._spark, f"{path}/*=*"):
            catalog.recoverPartitions(qualified_name)

    def read(self, name: str) -> DataFrame:
        qualified_name = self._find(name)
        self._spark.catalog.refreshTable(qualified_name)
        return self._spark.table(qualified_name)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        table = self._version(
            name, max(self._versions(name), default=0) + 1, df.schema.toDDL()
        )
        table.append(df, 0)
        self._drop(name)
        self._declare(name, table)
        return self._spark.table(self._qualified(name))

    def replace_view(self, name: str, query: str, source: str) -> DataFrame:
        self._drop(name)
        self._spark.sql(
            f"CREATE VIEW {self._qualified(name)} AS {query.format(source=self._find(source))}"
        )
        return self._spark.table(self._qualified(name))

    def reset_batch_table(self, name: str, schema: str) -> None:
        self.replace_table(
            name, create_local_df(self._spark, [], f"{schema}, {BATCH_COLUMN} bigint")
        )

    def put_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        self._append(
            name,
            df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")),
            batch_id + 1,
        )

    def append_load(self, name: str, df: DataFrame) -> None:
        self._append(name, df, self.load_count(name) + 1)

    def load_count(self, name: str) -> int:
        num_loads = table.last_batch() if (table := self._latest(name)) else 0
        if num_loads:
            # A job may have failed between writing a load and updating the catalog.
            self._point_at(name, table)
        return num_loads

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        qualified_name = self._find(name)
        schema = self._spark.table(qualified_name).schema
        table = self._latest(name, schema.toDDL())
        if not table:
            raise FileNotFoundError(
                f"{qualified_name} wasn't written to {self._location}, so nothing can be added there"
            )
        table.append(df.to(schema), batch_id)
        self._point_at(name, table)

    def _point_at(self, name: str, table: AppendTable) -> None:
        sql_args = {"folders": build_glob_pattern(table.path, table.folders())}
        self._spark.sql(
            f"ALTER TABLE {self._find(name)} SET LOCATION :folders", sql_args
        )

    def _version(self, name: str, version: int, schema: str) -> AppendTable:
        return AppendTable(
            self._spark, f"{self._location}/{name}/version={version}", schema
        )

    def _versions(self, name: str) -> list[int]:
        folders = glob_paths(self._spark, f"{self._location}/{name}/version=*")
        return sorted(
            (int(folder.rpartition("=")[2]) for folder in folders), reverse=True
        )

    def _latest(self, name: str, schema: str = "") -> AppendTable | None:
        """Return the latest committed version of the table, or None if there is none."""
        tables = (
            self._version(name, version, schema) for version in self._versions(name)
        )
        return next((table for table in tables if table.folders()), None)

    def _declare(self, name: str, table: AppendTable) -> None:
        folders = table.folders()
        schema = (
            table.read() if table.schema else self._spark.read.parquet(folders[0])
        ).schema
        self._spark.catalog.createTable(
            self._qualified(name),
            build_glob_pattern(table.path, folders),
            "parquet",
            schema,
        )

    def _find(self, name: str) -> str:
        """Return the qualified name, re-registering an earlier session's table if no metastore persisted it."""
        qualified_name = self._qualified(name)
        if not self._spark.catalog.tableExists(qualified_name) and (
            table := self._latest(name)
        ):
            self._declare(name, table)
        return qualified_name

    def _drop(self, name: str) -> None:
        if table_type := self._kind(name):
            self._spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self._qualified(name)}"
            )

    def _kind(self, name: str) -> str | None:
        catalog = self._spark.catalog
        qualified_name = self._qualified(name)
        return (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self._database)}.{_quote_identifier(name)}"


class JdbcWarehouse(Warehouse):
    """Tables in a SQL database. `options` are Spark JDBC data source options and must include ``url``.

    Reads and writes use ``numPartitions`` parallel connections, 8 by default. Views are materialized as tables,
    since the database may not support their Spark SQL definitions.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._spark = spark
        self._options = {
            "numPartitions": "8",
            "batchsize": "10000",
            "fetchsize": "10000",
            **options,
        }

    def read(self, name: str) -> DataFrame:
        url = self._options["url"]
        options = {**self._options, "preferTimestampNTZ": "true"}
        unpartitioned_df = self._spark.read.jdbc(url, name, properties=options)
        predicates = self._splits(name, unpartitioned_df.columns)
        return (
            self._spark.read.jdbc(url, name, predicates=predicates, properties=options)
            if predicates
            else unpartitioned_df
        )

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        self._write(name, df, "overwrite")
        if self.load_count(name):
            self._write(
                f"{name}_loads",
                create_local_df(self._spark, [], "load_no int"),
                "overwrite",
            )
        return self.read(name)

    def replace_view(self, name: str, query: str, source: str) -> DataFrame:
        return self.replace_table(
            name, self._spark.sql(query, source=self.read(source))
        )

    def reset_batch_table(self, name: str, schema: str) -> None:
        self.replace_table(
            name, create_local_df(self._spark, [], f"{schema}, {BATCH_COLUMN} bigint")
        )
        with self._statement() as statement:
            statement.executeUpdate(
                f"CREATE INDEX {name}_by_batch ON {name} ({self._column(BATCH_COLUMN)})"
            )

    def put_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        batch_predicate = f"{self._column(BATCH_COLUMN)} = {batch_id:d}"
        with self._statement() as statement:
            statement.executeUpdate(f"DELETE FROM {name} WHERE {batch_predicate}")
        self._write(
            name,
            df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")),
            "append",
            batch_predicate,
        )

    def append_load(self, name: str, df: DataFrame) -> None:
        # Spark tasks commit independently, so write to a staging table and publish it in a single transaction.
        self._write(f"{name}_incoming", df.select(self.read(name).columns), "overwrite")
        if not (num_loads := self.load_count(name)):
            self._write(
                f"{name}_loads",
                create_local_df(self._spark, [], "load_no int"),
                "overwrite",
            )
        with self._statement() as statement:
            statement.getConnection().setAutoCommit(False)
            statement.executeUpdate(f"INSERT INTO {name} SELECT * FROM {name}_incoming")
            statement.executeUpdate(
                f"INSERT INTO {name}_loads VALUES ({num_loads + 1:d})"
            )
            statement.executeUpdate(f"DROP TABLE {name}_incoming")
            statement.getConnection().commit()

    def load_count(self, name: str) -> int:
        loads_table = f"{name}_loads"
        with self._statement() as statement:
            metadata = statement.getConnection().getMetaData()
            exists = any(
                metadata.getTables(None, None, candidate, None).next()
                for candidate in (loads_table, loads_table.upper())
            )
        return self._count(loads_table) if exists else 0

    def _splits(self, name: str, columns: list[str]) -> list[str]:
        """Build one partition predicate per connection.

        Invoice lines are partitioned by date to avoid skew, since one customer may account for a third of them.
        """
        by_date = "invoice_date" in columns
        if not by_date and "customer_id" not in columns:
            return []
        key = self._column("invoice_date" if by_date else "customer_id")
        num_partitions = int(self._options["numPartitions"])
        with self._statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN({key}), MAX({key}) FROM {name}"
            )
            result_set.next()
            bounds = [result_set.getString(1), result_set.getString(2)]
        if None in bounds or num_partitions < 2:
            return []
        lower_bound, upper_bound = map(
            datetime.fromisoformat if by_date else int, bounds
        )
        values = (
            lower_bound + (upper_bound - lower_bound) * i // num_partitions
            for i in range(1, num_partitions)
        )
        boundaries = [f"{{ts '{value}'}}" if by_date else value for value in values]
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _count(self, name: str, predicate: str = "1 = 1") -> int:
        with self._statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {name} WHERE {predicate}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _write(
        self, name: str, df: DataFrame, mode: str, predicate: str = "1 = 1"
    ) -> None:
        """Write `df`, then verify that its row count equals the number of table rows matching `predicate`.

        If an executor is lost right after committing, its rows are inserted twice. Failing here makes
        the job or micro-batch rerun, which replaces them.
        """
        money_casts = {
            column: col(column).cast(_SQL_MONEY_TOTAL)
            for column, dtype in df.dtypes
            if dtype == MONEY_TOTAL_TYPE
        }
        df = materialize(df.withColumns(money_casts))
        df.write.format("jdbc").options(**self._options, dbtable=name).mode(mode).save()
        actual_count = self._count(name, predicate)
        expected_count = df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{expected_count} rows were sent to {name}, but {actual_count} arrived"
            )

    def _column(self, name: str) -> str:
        dialects = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self._options["url"]).quoteIdentifier(name)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
