"""Read and write files shared between jobs, on any file system that Spark supports."""

from collections.abc import Callable, Sequence
from enum import StrEnum

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from staypower.session import new_run_folder

# RFC 4180 quoting with no whitespace trimming, so that values round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# For writing only: Spark's default truncates to milliseconds. It reads this format without a pattern, which is faster.
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Values may contain line breaks, so CSV files aren't splittable and each is read by one task. This caps the task size.
MAX_CSV_FILE_ROWS = 250_000

# Matches what Spark writes to a table or model directory: data files, markers, partitions and model artifacts.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*,data,metadata,treesMetadata}"


class TableFormat(StrEnum):
    """Output format for features and scores: Parquet, or CSV for tools that need it."""

    PARQUET = "parquet"
    CSV = "csv"


def write_table(frame: DataFrame, path: str, table_format: TableFormat) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    if table_format == TableFormat.PARQUET:
        return write_parquet(frame, path)
    write_csv(frame, path)
    return read_parquet_or_csv(frame.sparkSession, path, dict(frame.dtypes).get)


def read_parquet_or_csv(
    spark: SparkSession,
    path: str,
    get_dtype: Callable[[str], str],
    parquet_schema: str | None = None,
) -> DataFrame:
    """Read Parquet or *.csv files. For CSV, column names come from the header and types from `get_dtype`."""
    if not (path.endswith(".csv") or glob_paths(spark, f"{path}/*.csv")):
        return (
            spark.read.schema(parquet_schema) if parquet_schema else spark.read
        ).parquet(path)
    header = spark.read.options(**_CSV_DIALECT).csv(path, multiLine=True).columns
    return materialize_csv(
        read_csv(
            spark, path, ", ".join(f"`{name}` {get_dtype(name)}" for name in header)
        )
    )


def materialize_csv(csv_df: DataFrame) -> DataFrame:
    """Stage the output of `read_csv` as Parquet in the shared directory, so later scans can be split and pruned."""
    return write_parquet(csv_df, new_run_folder(csv_df.sparkSession, "parsed"))


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back for downstream steps."""
    check_safe_to_overwrite(frame.sparkSession, path)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the CSV files at `path`. Each file has a header. Empty strings are read back as null."""
    check_safe_to_overwrite(frame.sparkSession, path)
    writer = frame.write.mode("overwrite").option(
        "maxRecordsPerFile", MAX_CSV_FILE_ROWS
    )
    writer.options(**_CSV_DIALECT, timestampNTZFormat=_CSV_TIME_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by `write_csv`. A header or value that doesn't match `schema` fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but previous Spark output, so a mistyped path can't delete unrelated files."""
    if is_file(spark, path) or len(_glob_statuses(spark, f"{path}/*")) > len(
        _glob_statuses(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
    ):
        raise FileExistsError(
            f"{path} holds files that no job wrote; move them or choose another output folder"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory or a glob pattern."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, resolved against the working directory."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    hadoop_path, file_system = _get_path_and_filesystem(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _get_path_and_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    # PySpark has no file system API, so use Hadoop's, which supports every store that Spark can read.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
