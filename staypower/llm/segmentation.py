"""N-best SentencePiece encoding and decoding of whole documents.

A text's lattice decomposes into fragments, about a word each, whose boundaries no piece crosses. The forward
pass runs once per distinct fragment. The N best paths can differ from the best path only in the N - 1 fragments
with the smallest margin between their best and second-best scores, so the backward search covers only those.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from staypower.llm.columns import text_bytes
from staypower.llm.fragments import Fragments, read_vocabulary_file
from staypower.llm.lattice import Vocabulary, best_path, best_paths
from staypower.llm.tasks import bounded_batches

N_BEST = 3

_BATCH_BYTES = 1 << 20
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "rank": "int32",
        "score": "double",
        "ids": pa.list_(pa.int32()),
        "round_trip": "bool",
    }
)


def encode_nbest(docs: DataFrame, model_path: str, n: int = N_BEST) -> DataFrame:
    """Compute the `n` best segmentations of each document, or all of them if there are fewer.

    Returns doc_id, rank (from 1), score (the sum of the pieces' scores), `ids`, and `round_trip`: whether
    the ids decode to the original text. Ties are broken deterministically, based only on the text.
    An empty text has a single segmentation with no ids.
    """
    if n < 1:
        raise ValueError("At least one segmentation must be asked for")
    # Each Python worker unpickles a broadcast once, so state cached in it is reused across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"model": read_vocabulary_file(model_path), "memory": {}}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes", _BATCH_BYTES):
            if "vocabulary" not in worker_state.value:
                worker_state.value["vocabulary"] = Vocabulary(
                    worker_state.value["model"]
                )
            vocabulary, texts = (
                worker_state.value["vocabulary"],
                batch["bytes"].to_pylist(),
            )
            row_indices, ranks, scores, ids = zip(
                *segment(texts, vocabulary, n, worker_state.value["memory"]),
                strict=True
            )
            round_trips = [
                vocabulary.decode(token_ids) == texts[row_index]
                for row_index, token_ids in zip(row_indices, ids, strict=True)
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"].take(list(row_indices)),
                    ranks,
                    scores,
                    ids,
                    round_trips,
                ],
                _ENCODED_SCHEMA,
            )

    binary_docs = docs.select(col("doc_id").cast("long"), text_bytes().alias("bytes"))
    return binary_docs.mapInArrow(encode_partition, from_arrow_schema(_ENCODED_SCHEMA))


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text, skipping null, control and unknown ids. A null array returns null."""
    vocabulary = Vocabulary(read_vocabulary_file(model_path))

    def decode_batch(rows: pa.Array) -> pa.Array:
        texts = [
            (
                vocabulary.decode(row.values.drop_null().to_numpy())
                if row.is_valid
                else None
            )
            for row in rows
        ]
        return pa.array(texts, pa.binary())

    return arrow_udf(decode_batch, "binary")(ids).cast("string")


def segment(
    texts: Sequence[bytes], vocabulary: Vocabulary, n: int, cache: dict
) -> Iterator[tuple]:
    """Yield (index in `texts`, rank, score, ids) for the `n` best segmentations of each text."""
    fragments = Fragments.of(
        [text and vocabulary.prefix + text for text in texts], vocabulary.cuts
    )
    fragment_paths = fragments.look_up(
        cache,
        lambda uncached: (
            best_path(vocabulary.viterbi([fragment])) for fragment in uncached
        ),
    )
    best_ids, id_starts = fragments.spell_out([ids for ids, _, _ in fragment_paths])
    scores = np.array([score for _, score, _ in fragment_paths])
    margins = np.array([margin for _, _, margin in fragment_paths])

    for row_index, (text_start, text_stop) in enumerate(
        pairwise(fragments.bounds.tolist())
    ):
        codes = fragments.codes[text_start:text_stop]
        candidate_indices = (
            np.sort(np.argsort(margins[codes], kind="stable")[: n - 1]) + text_start
        )
        unchanged_spans = zip(
            id_starts[[text_start, *candidate_indices + 1]],
            id_starts[[*candidate_indices, text_stop]],
            strict=True,
        )
        unchanged_parts = [
            best_ids[start:stop].tobytes() for start, stop in unchanged_spans
        ]
        lattice = vocabulary.viterbi(
            [fragments.distinct[code] for code in fragments.codes[candidate_indices]]
        )
        best_score = float(scores[codes].sum())
        for rank, (loss, path) in enumerate(islice(best_paths(lattice), n), 1):
            parts = [bytearray(part) for part in unchanged_parts]
            for _, _, ids, fragment_index in path:
                parts[fragment_index] += ids
            yield row_index, rank, best_score - loss, np.frombuffer(
                b"".join(parts), "<i4"
            )
