"""Read the retailer's Parquet tables and create small parameter tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staypower.sources import schemas
from staypower.sources.files import read_parquet_or_csv

# prior_features is omitted: its country columns vary, so its schema is inferred from the files.
TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "invoice_export": schemas.EXPORT_LINES,
    "invoice_feed": schemas.INVOICE_FEED,
    "prior_scores": schemas.SCORES,
    "prior_holdout": schemas.PREDICTIONS,
    "scenarios": schemas.SCENARIOS,
    "campaign_plans": schemas.CAMPAIGN_PLANS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scored customers from Parquet or CSV."""
    return read_parquet_or_csv(
        spark, path, schemas.customer_column_type, schemas.SCORES
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from parameters or fitted values, which Spark can use without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
