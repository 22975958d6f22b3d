"""Shared helpers for building test data and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staypower.ml.scaling import MEASURES
from staypower.sources import schemas
from staypower.sources.tables import TABLE_SCHEMAS, create_local_df, table_path

COUNTRY_FLAGS = [
    f"country_{name}"
    for name in ("france", "germany", "ireland", "other", "spain", "united_kingdom")
]
FEATURES = [*MEASURES, *COUNTRY_FLAGS]
SCHEMAS = {
    **TABLE_SCHEMAS,
    "prior_features": schemas.build_feature_schema(COUNTRY_FLAGS),
}


def make_invoice_line(
    customer=1,
    date="2011-06-01",
    invoice="1",
    quantity=1,
    price="1",
    stock="A",
    country="France",
    description="Mug",
):
    """Build an invoice line tuple that defaults to a valid sale."""
    date = date and datetime.fromisoformat(date)
    price = price and Decimal(price)
    return invoice, stock, description, quantity, date, price, customer, country


def create_invoice_lines_df(spark, lines):
    return create_local_df(spark, lines, schemas.INVOICE_LINES)


def create_points_df(spark, points, labels=None):
    """Create a DataFrame with one feature vector per matrix row and sequential customer IDs starting at 0."""
    labels = np.ones(len(points)) if labels is None else labels
    rows = [
        (i, int(labels[i]), list(map(float, point))) for i, point in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "customer_id bigint, churned int, point array<double>"
    )


def write_tables(data_dir, tables):
    """Write each list of rows as a Parquet table in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )
    return str(data_dir)


def write_export_files(data_dir, output_dir):
    """Reconstruct the original CSV files from the `invoice_export` table in `data_dir`."""
    output_dir.mkdir(exist_ok=True)
    export_pdf = (
        pq.read_table(table_path(data_dir, "invoice_export"))
        .sort_by("line_no")
        .to_pandas()
    )
    for file_name, lines in export_pdf.groupby("file_name"):
        (output_dir / file_name).write_bytes(
            b"".join(raw_line + b"\r\n" for raw_line in lines.raw_line)
        )
    return output_dir


def read_pandas(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pandas()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that `df` matches an Arrow table's columns, types and rows, ignoring row order and float rounding."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, node_prefix, metric):
    """Execute `df` and sum a metric over the physical plan nodes whose names start with `node_prefix`."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        children = node.children().concat(node.subqueries())
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of all queries run inside the block."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    plans = []
    baseline_id = list_executions().last().executionId()
    yield plans
    executions = list_executions().reverseIterator()
    while (execution := executions.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


def standardize_features(features_pdf):
    """Return the standardized feature matrix for a pandas DataFrame."""
    values = features_pdf[FEATURES].fillna(0).to_numpy(float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def pairwise_distances(points):
    """Return the pairwise Euclidean distance matrix with the diagonal set to infinity."""
    distances = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    ).reshape(len(points), len(points))
    np.fill_diagonal(distances, np.inf)
    return distances


def pairwise_auc(labels, scores):
    """Compute ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
