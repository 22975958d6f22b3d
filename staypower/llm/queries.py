"""Predefined queries that run the corpus operators on a directory of `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from staypower.llm.columns import text_bytes
from staypower.llm.jaccard_join import jaccard_join
from staypower.llm.licenses import fit_license_model, scan_licenses
from staypower.llm.packing import pack_documents, explode_pieces
from staypower.llm.quality_classifier import score_quality
from staypower.llm.quality_rules import evaluate_quality
from staypower.llm.repeats import remove_repeats
from staypower.llm.segmentation import encode_nbest
from staypower.llm.sharding import with_size_and_hash, assign_shards, rebalance
from staypower.llm.toxicity import score_toxicity
from staypower.llm.vector_search import quantize, top_k
from staypower.session import materialize, new_run_folder
from staypower.sources.tables import read_table

SHARDS = 40
MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
QUERY_STRIDE = 50
NEIGHBORS = 5
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# DuckDB SQL equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBORS}
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards and a position in it (`slot`), using a new slot map."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_bytes())
    )
    records = materialize(with_size_and_hash(docs).drop("text"))
    slot_map = rebalance(records, new_run_folder(spark, "slot-map"), SHARDS)
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on the labels outside the holdout set."""
    scores = score_quality(
        _read_documents(spark, data_dir),
        read_training_labels(spark, data_dir, "quality"),
    )
    return _apply_threshold(scores, MIN_QUALITY_SCORE)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more and return per-document removal counts and a digest of the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the weighted vote of the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, find the five other embeddings with the highest inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBORS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families mentioned in each document, along with the matching paragraphs."""
    return scan_licenses(_read_documents(spark, data_dir), fit_license_model(spark))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best SentencePiece encodings per document and whether each decodes to the original text."""
    return encode_nbest(_read_documents(spark, data_dir), PIECE_MODEL).withColumn(
        "n_pieces", size("ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its ids."""
    pieces = explode_pieces(
        pack_documents(
            _read_documents(spark, data_dir), PACKING_TOKENIZER, END_OF_DOCUMENT
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic from weak supervision and labels outside the holdout set."""
    scores = score_toxicity(
        _read_documents(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )
    return _apply_threshold(scores, MIN_TOXIC_SCORE)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read doc_id and `label_column` (aliased to `label`) from the labels table, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
