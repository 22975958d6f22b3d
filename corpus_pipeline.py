"""From raw documents to packed training sequences: filter, deduplicate, tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and `labels`
tables. All stages except the last preserve the input columns. Null text is treated as empty, repeated rows are
treated as duplicates, and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from staypower.llm.jaccard_join import drop_near_duplicates
from staypower.llm.packing import pack_documents, explode_pieces
from staypower.llm.quality_rules import drop_low_quality
from staypower.llm.queries import (
    END_OF_DOCUMENT,
    MIN_TOXIC_SCORE,
    PACKING_TOKENIZER,
    read_training_labels,
)
from staypower.llm.repeats import strip_repeats
from staypower.llm.toxicity import drop_toxic
from staypower.reporting import log
from staypower.session import build_session, new_run_folder
from staypower.sources.files import write_parquet
from staypower.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty documents."""
    return drop_low_quality(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely toxic. Empty documents are retained."""
    return drop_toxic(
        docs, read_training_labels(spark, sf_dir, "toxic"), MIN_TOXIC_SCORE
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each cluster. Empty documents form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute `n_chars` if present. All documents are retained, even if emptied."""
    stripped_df = strip_repeats(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece, with its position and IDs."""
    return explode_pieces(pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_civil),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each writes a table under `output_dir` (default: a new shared directory)."""
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{stage_name}")
        log.info(
            "%s wrote %d rows to %s/%s",
            stage_name,
            docs.count(),
            output_dir,
            stage_name,
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder under which each stage writes its table"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), options.tables, options.output)
