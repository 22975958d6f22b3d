"""Forest serialization to the node table format that Spark ML uses for model persistence."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from staypower.session import run_concurrently, new_run_folder
from staypower.sources.tables import create_local_df

_NODE_STRUCT_SQL = """named_struct(
    'id', id, 'prediction', churned / weight, 'impurity', churned / weight * (1 - churned / weight),
    'impurityStats', array(weight, churned, churned), 'rawCount', size, 'gain', if(gain > 0, gain, -1D),
    'leftChild', if(gain > 0, child, -1), 'rightChild', if(gain > 0, child + 1, -1),
    'split', named_struct(
        'featureIndex', if(gain > 0, feature, -1),
        'leftCategoriesOrThreshold', if(gain > 0, array(threshold), array()),
        'numCategories', -1
    )
) AS nodeData"""


def write_forest(
    spark: SparkSession,
    num_features: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    gain: np.ndarray,
    class_sizes: np.ndarray,
    class_weights: np.ndarray,
) -> str:
    """Save arrays indexed by tree and node as a Spark ML model, and return the path of its new directory.

    Node indices are 1-based, and a node n with positive `gain` has children 2n and 2n + 1. `class_sizes` holds
    each node's row count per class, and `class_weights` holds the per-row weight of each class.
    """
    is_split = gain > 0
    node_exists = is_split[:, np.arange(is_split.shape[1]) // 2]
    node_exists[:, 1] = True
    columns = {
        "treeID": np.nonzero(node_exists)[0].astype(np.int32),
        "id": node_exists.cumsum(axis=1, dtype=np.int32)[node_exists] - 1,
        "child": 2 * is_split.cumsum(axis=1, dtype=np.int32)[node_exists] - 1,
        "feature": feature[node_exists].astype(np.int32),
        "threshold": threshold[node_exists],
        "gain": gain[node_exists],
        "size": class_sizes[node_exists].sum(axis=1),
        "weight": (class_sizes[node_exists] * class_weights).sum(axis=1),
        "churned": class_sizes[node_exists][:, 1] * class_weights[1],
    }
    nodes = (
        spark.createDataFrame(pa.table(columns))
        .coalesce(1)
        .selectExpr("treeID", _NODE_STRUCT_SQL)
    )
    tree_rows = [
        (tree, _build_metadata_json(spark, "DecisionTreeRegressionModel", {}), 1.0)
        for tree in range(len(gain))
    ]
    tree_metadata = create_local_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    params = {"numTrees": len(gain)}
    forest_json = _build_metadata_json(
        spark, "RandomForestRegressionModel", params, numFeatures=num_features, **params
    )
    path = new_run_folder(spark, "forest")
    run_concurrently(
        spark,
        lambda: nodes.write.parquet(f"{path}/data"),
        lambda: tree_metadata.coalesce(1).write.parquet(f"{path}/treesMetadata"),
        lambda: create_local_df(spark, [[forest_json]], "value string")
        .coalesce(1)
        .write.text(f"{path}/metadata"),
    )
    return path


def _build_metadata_json(
    spark: SparkSession, kind: str, params: dict[str, int], **extra_metadata: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": kind,
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
