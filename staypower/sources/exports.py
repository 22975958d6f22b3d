"""Raw invoice exports: ISO-8859-1 CSV files, parsed line by line so that a malformed line can't corrupt others.

Exports are represented as *export lines* (file_name, line_no, raw_line), read from a directory of CSV files
or from a Parquet archive that already has this schema.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    decode,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    url_decode,
    when,
)

from staypower.operators.joins import join_lookup
from staypower.session import broadcast_if_small, materialize
from staypower.sources.date_formats import (
    DATE_FORMATS,
    DEFAULT_DATE_FORMAT,
    to_iso_timestamp,
)
from staypower.sources.files import absolute_path, is_file
from staypower.sources.schemas import EXPORT_LINES, INVOICE_COLUMNS, INVOICE_TYPES

ENCODING = "ISO-8859-1"
STATUS_OK = "ok"

# Enough for 100 TB in 128 MB splits. Beyond that, per-split and per-file metadata is joined with a shuffle.
_MAX_BROADCAST_SPLITS = 1_000_000

_SCHEME_AND_HOST_PATTERN = r"^[^/]*(?://[^/]*)?"

# One RFC 4180 field. Possessive quantifiers keep matching linear, however long the field is.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"\A(?:(?:{FIELD_PATTERN}),){{{len(INVOICE_COLUMNS) - 1}}}(?:{FIELD_PATTERN})\z"
)

# Accepted formats for the numeric fields.
_QUANTITY_PATTERN = r"\A-?\d{1,9}\z"
_PRICE_PATTERN = r"\A-?\d{1,7}(?:\.\d{1,3})?\z"
_CUSTOMER_ID_PATTERN = r"\A\d{1,18}(?:\.0)?\z"

# The status assigned to a line when a field fails to parse, in validation order.
_ERROR_STATUS_BY_COLUMN = {
    "quantity": "bad_quantity",
    "invoice_date": "bad_date",
    "unit_price": "bad_price",
    "customer_id": "bad_customer",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines from the CSV files at or under `path`, or from an archive if `path` ends in .parquet."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(EXPORT_LINES).parquet(path)
    return assign_line_numbers(
        with_file_split(spark.read.text(path, recursiveFileLookup=True)), path
    )


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Select each line's raw bytes, file path and split offset from a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw_line"),
    )


def assign_line_numbers(lines_df: DataFrame, path: str) -> DataFrame:
    """Convert the output of `with_file_split` to export lines, with file names relative to `path`.

    A line's number is its position within its split plus the line count of the file's earlier splits, so a
    large file can still be read in parallel.
    """
    indexed_df = materialize(
        lines_df.withColumn("place", monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy("file_path", "split_start").agg(
        F.min("place").alias("first_place"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("lines")
    root_pattern = f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]*){{{_root_depth(lines_df.sparkSession, path)}}}/"
    escaped_name = replace(
        regexp_replace("file_path", root_pattern, ""), lit("+"), lit("%2B")
    )
    offsets_df = splits_df.select(
        "file_path",
        "split_start",
        url_decode(escaped_name).alias("file_name"),
        (lines_before - col("first_place") + 1).alias("shift"),
    )
    return indexed_df.join(
        broadcast_if_small(offsets_df, _MAX_BROADCAST_SPLITS),
        ["file_path", "split_start"],
    ).select("file_name", (col("place") + col("shift")).alias("line_no"), "raw_line")


def parse_export(
    lines_df: DataFrame,
    date_format: str | None = DEFAULT_DATE_FORMAT,
    encoding: str = ENCODING,
) -> DataFrame:
    """Parse batch or streaming export lines into typed columns, skipping headers and empty lines.

    `status` is 'ok' or the first validation failure. Malformed lines have null invoice columns and keep
    their `raw_line`, which is null for valid lines.

    If `date_format` is None, an extra pass infers it per file, which requires a batch of complete files. The entry in
    DATE_FORMATS that yields the most valid lines is used (the first on a tie), and its index is added as `format_no`.
    """
    fields_df = _with_fields(lines_df, encoding)
    if date_format is None:
        fields_df = _with_format_no(fields_df)
        candidates = (
            when(col("format_no") == i, _parse_timestamp(fmt))
            for i, fmt in enumerate(DATE_FORMATS)
        )
        typed_df = _with_status(fields_df, coalesce(*candidates))
    else:
        typed_df = _with_status(fields_df, _parse_timestamp(date_format))
    is_valid = col("status") == STATUS_OK
    return typed_df.select(
        "file_name",
        "line_no",
        "status",
        *(when(is_valid, col("value")[name]).alias(name) for name in INVOICE_COLUMNS),
        when(~is_valid, col("raw_line")).alias("raw_line"),
        *([] if date_format else ["format_no"]),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid invoice lines from the output of `parse_export`."""
    return parsed_df.where(col("status") == STATUS_OK).select(*INVOICE_COLUMNS)


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, line number, raw bytes and error status of each line that `parse_export` rejected."""
    return parsed_df.where(col("status") != STATUS_OK).select(
        "file_name", "line_no", "raw_line", "status"
    )


def describe_files(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's date format, line counts and date range. Requires inferred date formats."""
    is_valid = col("status") == STATUS_OK
    return parsed_df.groupBy("file_name", "format_no").agg(
        count_if(is_valid).alias("readable_count"),
        count_if(~is_valid).alias("unreadable_count"),
        count_if(is_valid & col("invoice_date").isNull()).alias("undated_count"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        count_distinct("invoice_date").alias("distinct_times"),
    )


def _root_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the input directory: `path` itself, or the parent of a file or of the first wildcard."""
    segments = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", absolute_path(spark, path))
        .rstrip("/")
        .split("/")[1:]
    )
    prefix_depth = next(
        (
            depth
            for depth, segment in enumerate(segments)
            if re.search(r"[*?\[{]", segment)
        ),
        len(segments),
    )
    return prefix_depth - 1 if is_file(spark, path) else prefix_depth


def _with_fields(lines_df: DataFrame, encoding: str) -> DataFrame:
    data_df = lines_df.where((col("line_no") != 1) & (length("raw_line") > 0))
    decoded_df = _with_column_evaluated_once(
        data_df, "line", decode("raw_line", encoding)
    )
    fields_df = _with_column_evaluated_once(
        decoded_df, "fields", _split_csv_fields(col("line"))
    )
    return _with_column_evaluated_once(
        fields_df, "text", _unquote_fields(col("fields"))
    )


def _with_status(fields_df: DataFrame, timestamp: Column) -> DataFrame:
    status = when(~array_size("fields").eqNullSafe(len(INVOICE_COLUMNS)), "bad_fields")
    for name, error_status in _ERROR_STATUS_BY_COLUMN.items():
        status = status.when(
            col("text")[name].isNotNull() & col("value")[name].isNull(), error_status
        )
    typed_df = _with_column_evaluated_once(
        fields_df, "value", _cast_fields(col("text"), timestamp)
    )
    return typed_df.withColumn("status", status.otherwise(STATUS_OK))


def _with_format_no(fields_df: DataFrame) -> DataFrame:
    # Validate with a placeholder date to find the lines whose other fields are all valid.
    validated_df = _with_status(fields_df, lit("2000-01-01"))
    is_valid = col("status") == STATUS_OK
    match_counts = array(
        *(count(when(is_valid, _parse_timestamp(fmt))) for fmt in DATE_FORMATS)
    )
    best_format_no = (
        (array_position(match_counts, array_max(match_counts)) - 1)
        .cast("int")
        .alias("format_no")
    )
    files_df = materialize(
        validated_df.groupBy("file_name").agg(best_format_no, count("*").alias("count"))
    )
    if files_df.count() <= _MAX_BROADCAST_SPLITS:
        return fields_df.join(broadcast(files_df.drop("count")), "file_name")
    return join_lookup(
        fields_df, files_df.drop("count"), "file_name", key_rows=files_df
    )


def _parse_timestamp(date_format: str) -> Column:
    return to_iso_timestamp(col("text.invoice_date"), date_format).try_cast(
        INVOICE_TYPES["invoice_date"]
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    # Catalyst would inline a projected expression into every filter that uses it, but can't inline a generator.
    return df.withColumn(name, explode(array(expr)))


def _split_csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if it has quotes but isn't a well-formed record."""
    quoted_fields = when(
        line.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")),
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _unquote_fields(fields: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unquoted).otherwise(field),
        )

    return struct(
        *(unquote(get(fields, i)).alias(name) for i, name in enumerate(INVOICE_COLUMNS))
    )


def _cast_fields(text: Column, timestamp: Column) -> Column:
    """Cast the fields to their declared types. Invalid values become null."""

    def null_if_invalid(name: str, pattern: str) -> Column:
        return when(text[name].rlike(pattern), text[name])

    validated = {
        "quantity": null_if_invalid("quantity", _QUANTITY_PATTERN),
        "invoice_date": timestamp,
        "unit_price": null_if_invalid("unit_price", _PRICE_PATTERN),
        "customer_id": substring_index(
            null_if_invalid("customer_id", _CUSTOMER_ID_PATTERN), ".", 1
        ),
    }
    return struct(
        *(
            validated.get(name, text[name]).try_cast(dtype).alias(name)
            for name, dtype in INVOICE_TYPES.items()
        )
    )
