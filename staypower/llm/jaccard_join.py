"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of the candidates.

1. Documents with the same shingle set are deduplicated into a single node.
2. Nodes that match on a band of their MinHash signatures share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks is one *tile*, so each unit of work is bounded regardless of bucket size.
3. If most of a large bucket is proven to be a clique (see `cliques`), the tiles within that clique are
   skipped. The cost of a group of near-duplicates is then linear in its size rather than quadratic.
4. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as it is almost
   certain to fall below the threshold. Texts are fetched only for the remaining nodes.
5. Their similarities are computed exactly. A tile emits each node's link count and one edge that
   keeps its cluster connected. Pairs never leave the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from staypower.llm.cliques import find_cliques
from staypower.llm.columns import row_key
from staypower.llm.components import connected_components, union_components
from staypower.llm.minhash import (
    SIGNATURE_LENGTH,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    count_shared_shingles,
    hash_shingles,
    compute_signature,
)
from staypower.llm.node_blocks import (
    count_required_blocks,
    count_required_slots,
    join_texts,
)
from staypower.llm.storage import checkpoint_and_release
from staypower.llm.tasks import apply_text_udf
from staypower.operators.joins import join_lookup
from staypower.session import get_shuffle_partitions

DEFAULT_SIMILARITY = SimilarityConfig()
BLOCK_NODES = 2048

_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "shingles": pa.int64(), "signature": pa.binary()}
)
_TILE_KEYS = ("bucket", "low_block", "high_block")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one row per document with doc_id, class_id, n_links and n_copies.

    Two documents are linked if their similarity reaches the threshold. `n_links` counts the other documents
    linked to this one, and `n_copies` counts those with an identical shingle set. A cluster is a connected
    component of the link graph, and its `class_id` is its minimum doc_id.

    Words are split on ASCII whitespace and are not normalized. A text shorter than a shingle, including one
    with no words, is linked only to texts with the same words. Duplicate rows count as copies.
    """
    sketches = _compute_sketches(docs, similarity)
    nodes = _cluster_nodes(docs, sketches, similarity, block_nodes)
    rows = join_lookup(
        sketches.select("key.doc_id", "digest"), nodes.drop("key"), "digest", nodes
    )
    n_copies = col("count") - 1
    return rows.select(
        "doc_id",
        "class_id",
        (col("links") + n_copies).alias("n_links"),
        n_copies.alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, the one with the minimum doc_id, with all its columns."""
    nodes = _cluster_nodes(
        docs, _compute_sketches(docs, similarity), similarity, BLOCK_NODES
    )
    representative_keys = nodes.where("names_class").select("key").hint("shuffle_hash")
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        rows.join(representative_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        shingles = hash_shingles(text, similarity.shingle_words)
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            compute_signature(shingles),
        )

    sketches = docs.select(
        row_key().alias("key"),
        apply_text_udf(compute_sketch, _SKETCH_TYPE).alias("sketch"),
    )
    return checkpoint_and_release(sketches.select("key", "sketch.*"))


def _cluster_nodes(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return one row per shingle set: digest, first key, count, links to other sets' documents, and cluster."""
    first_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    distinct = sketches.groupBy(*_SKETCH_TYPE.names).agg(
        first_key.alias("key"), count("*").alias("count")
    )
    nodes = checkpoint_and_release(
        distinct.withColumns(
            {
                "node": monotonically_increasing_id(),
                "room": count_required_slots(col("shingles")),
            }
        )
    )

    members = _assign_lsh_buckets(nodes, similarity)
    cliques = find_cliques(members, nodes, docs, similarity, block_nodes)
    tile_links = _verify_candidates(
        _prune(_assign_tiles(members, nodes, cliques, block_nodes), similarity),
        docs,
        similarity,
    )
    verified = tile_links.unionByName(cliques.withColumnRenamed("clique", "root"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(
        verified.where(col("node") != col("root")).select("node", "root")
    )
    joined = (
        nodes.drop("signature")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    with_roots = checkpoint_and_release(
        joined.withColumn("root", coalesce("root", "node")).fillna({"links": 0})
    )

    clusters = checkpoint_and_release(
        with_roots.groupBy("root").agg(
            first_key.alias("first"), count("*").alias("count")
        )
    )
    labeled = join_lookup(with_roots, clusters.drop("count"), "root", clusters)
    is_representative = (col("key") == col("first")).alias("names_class")
    return checkpoint_and_release(
        labeled.select(
            "digest",
            "key",
            "count",
            "links",
            col("first.doc_id").alias("class_id"),
            is_representative,
        )
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and bucket, with the slot count of each. Single-node buckets (the majority) are dropped."""
    band_bytes = similarity.band_values * SIGNATURE_DTYPE.itemsize
    bands = explode(
        sequence(lit(0), lit(SIGNATURE_LENGTH // similarity.band_values - 1))
    ).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    members = nodes.select("*", bands).select("node", "room", "band", bucket)
    buckets = members.groupBy("bucket").agg(
        count("*").alias("count"), F.sum("room").alias("bucket_room")
    )
    shared_buckets = checkpoint_and_release(buckets.where(col("count") > 1))
    return checkpoint_and_release(
        join_lookup(members, shared_buckets.drop("count"), "bucket", shared_buckets)
    )


def _plan_bucket_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    """Compute each bucket's block counts: `inner` for its largest clique and `outer` for all other nodes.

    Buckets that consist of a single clique are excluded.
    """
    clique_sizes = members.groupBy("bucket", "clique").agg(
        count("*").alias("count"), F.sum("room").alias("room")
    )
    largest = F.max(
        when(col("clique").isNotNull(), struct("room", "count", "clique"))
    ).alias("largest")
    buckets = clique_sizes.groupBy("bucket").agg(
        largest, F.sum("count").alias("count"), F.sum("room").alias("room")
    )
    inner_count = zeroifnull("largest.count")
    inner_slots = zeroifnull("largest.room")
    return buckets.where(col("count") > inner_count).select(
        "bucket",
        "count",
        col("largest.clique").alias("inner_clique"),
        count_required_blocks(inner_count, inner_slots, block_nodes).alias("inner"),
        count_required_blocks(
            col("count") - inner_count, col("room") - inner_slots, block_nodes
        ).alias("outer"),
    )


def _assign_tiles(
    members: DataFrame, nodes: DataFrame, cliques: DataFrame, block_nodes: int
) -> DataFrame:
    """Return one assignment (`seat`) per node and tile. Outer blocks pair with all blocks, inner ones only with outer."""
    members = members.join(cliques.select("node", "clique"), "node", "left")
    layouts = checkpoint_and_release(_plan_bucket_blocks(members, block_nodes))
    with_layout = join_lookup(
        members.select("node", "band", "bucket", "clique"),
        layouts.drop("count"),
        "bucket",
        layouts,
    )

    is_inner = col("clique") == col("inner_clique")
    n_inner = col("inner")
    n_outer = col("outer")
    block = when(is_inner, n_outer + pmod(xxhash64("node"), n_inner)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    other_block = col("other_block")
    side = signum(block - other_block).cast("int").alias("side")
    clique = coalesce("clique", "node").alias("clique")
    return (
        with_layout.join(nodes, "node")
        .withColumn("other_block", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            "bucket",
            least(block, other_block).alias("low_block"),
            greatest(block, other_block).alias("high_block"),
            struct(side, "node", clique, "band", "key", "count", "signature").alias(
                "seat"
            ),
        )
    )


def _prune(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the tile assignments that occur in a candidate pair. Most tiles are tiny, so they are processed in batches."""

    @arrow_udf("array<boolean>")
    def flag_candidates(tiles: pa.Array) -> pa.Array:
        offsets = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
        is_candidate = np.zeros(offsets[-1], bool)
        for a, b in _generate_candidate_pairs(
            pa.Table.from_struct_array(tiles.flatten()), offsets, similarity
        ):
            is_candidate[a] = is_candidate[b] = True
        return pa.ListArray.from_arrays(offsets, is_candidate)

    repartitioned = seats.repartition(
        get_shuffle_partitions(seats.sparkSession), *_TILE_KEYS
    )
    tiles = repartitioned.groupBy(*_TILE_KEYS).agg(
        sort_array(collect_list("seat")).alias("seat")
    )
    flagged = tiles.withColumn("wanted", flag_candidates("seat"))
    seats = flagged.select(*_TILE_KEYS, inline_outer(arrays_zip("seat", "wanted")))
    return checkpoint_and_release(seats.where("wanted").select(*_TILE_KEYS, "seat.*"))


def _verify_candidates(
    seats: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact similarity. Per tile and linked node, return the linked document count and minimum connected node."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
        nodes, doc_counts, sides = (
            tile[name].to_numpy() for name in ("node", "count", "side")
        )
        shingle_sets = [
            hash_shingles(text.as_py(), similarity.shingle_words)
            for text in tile["bytes"]
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        right_start = np.count_nonzero(sides < 0)
        shared_counts = count_shared_shingles(
            shingle_sets, np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)
        )
        sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(sorted_nodes))
        for a, b in _generate_candidate_pairs(
            tile, np.array([0, len(tile)]), similarity
        ):
            intersection = shared_counts[a, b - right_start]
            is_linked = (
                intersection / (sizes[a] + sizes[b] - intersection)
                >= similarity.threshold
            )
            a, b = a[is_linked], b[is_linked]
            np.add.at(link_counts, np.append(a, b), doc_counts[np.append(b, a)])
            roots = union_components(roots, ranks[a], ranks[b])
        return pa.table(
            {"node": nodes, "links": link_counts, "root": sorted_nodes[roots[ranks]]}
        ).filter(link_counts > 0)

    tiles = join_texts(seats, docs).repartition(
        get_shuffle_partitions(seats.sparkSession), *_TILE_KEYS
    )
    return checkpoint_and_release(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(
            verify_tile, "node long, links long, root long"
        )
    )


def _generate_candidate_pairs(
    seats: pa.Table, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate pairs as row indices into `seats`, which is split into tiles at `offsets`, each sorted by side.

    Side 0 pairs with later rows and side -1 with all of side 1. Pairs within a clique are skipped as already counted.
    """
    sides = seats["side"].to_numpy()
    tile_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    right_starts = offsets[:-1] + np.bincount(
        tile_ids[sides < 0], minlength=len(offsets) - 1
    )
    stops = offsets[1:][tile_ids]
    starts = np.select(
        [sides == 0, sides < 0],
        [np.arange(len(seats)) + 1, right_starts[tile_ids]],
        stops,
    )
    signatures = np.frombuffer(
        b"".join(seats["signature"].to_pylist()), SIGNATURE_DTYPE
    ).reshape(-1, SIGNATURE_LENGTH)
    cliques = seats["clique"].to_numpy()
    for a, b in similarity.promising_pairs(
        signatures, seats["band"].to_numpy(), starts, stops - starts
    ):
        is_cross_clique = cliques[a] != cliques[b]
        yield a[is_cross_clique], b[is_cross_clique]
