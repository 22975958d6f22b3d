"""Block sizing and document text lookup for the nodes of a similarity join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest, least, lit

from staypower.llm.columns import row_key, text_bytes

# A node with more shingles than this uses more than one slot in a block, which also bounds the block's text size.
_SHINGLES_PER_SLOT = 512


def count_required_slots(shingle_count: Column) -> Column:
    """Return the number of block slots used by a node with `shingle_count` shingles."""
    return greatest(shingle_count / _SHINGLES_PER_SLOT, lit(1.0))


def count_required_blocks(
    node_count: Column, total_slots: Column, block_nodes: int
) -> Column:
    """Return the number of blocks needed for `node_count` nodes that use `total_slots` slots."""
    return least(ceil(total_slots / block_nodes), node_count)


def join_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the `key` of each materialized row with the `bytes` of its document."""
    texts = docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    matched_texts = texts.join(
        rows.select("key").hint("shuffle_hash"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return rows.join(matched_texts, "key").drop("key")
