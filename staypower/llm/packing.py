"""Pack documents into training sequences with online sum-of-squares bin packing (Csirik et al., 2006).

Each document first fills as many full sequences as possible. The remainder goes into a partially filled
sequence or a new one, whichever minimizes the sum of squared sequence counts per fill level. This keeps
gaps of all sizes available, so that later documents fit exactly.

Documents are hashed into groups of bounded size (the `lane` column) that are packed independently. The result
depends only on the documents, not on their partitioning, so task retries are deterministic.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from staypower.llm.columns import text_bytes
from staypower.llm.fragments import BATCH_BYTES, TOKEN_ID_DTYPE, read_vocabulary_file
from staypower.llm.tasks import bounded_batches
from staypower.llm.tokenizing import Encoder
from staypower.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_GROUP = 4096

# At the end of a group, gaps below this fraction of a sequence are left as padding: they aren't worth a split.
_NEGLIGIBLE_PADDING_RATIO = 1 / 128
_SEQUENCES_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_TYPE = pa.struct(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first `length` ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = SEQUENCE_TOKENS,
    docs_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack all ids into sequences of at most `max_length` tokens.

    Returns one row per sequence: a unique sequence_id, its `ids` as little-endian unsigned 32-bit integers
    without padding, and its `pieces` (doc_id, start in the document, length, doc_tokens, offset in the sequence).
    An empty text is encoded as just `eos_id`. Duplicate rows are packed separately.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    # Each Python worker unpickles a broadcast once, so the encoder cached in it is reused across tasks.
    worker_state = spark.sparkContext.broadcast(
        {"definition": read_vocabulary_file(tokenizer_path)}
    )

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for batch in bounded_batches(batches, "bytes", BATCH_BYTES):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = Encoder(
                    worker_state.value["definition"]
                )
            encoded = worker_state.value["encoder"].encode(batch["bytes"].to_pylist())
            for group_id, doc_id, ids in zip(
                batch["lane"].to_pylist(),
                batch["doc_id"].to_pylist(),
                encoded,
                strict=True,
            ):
                yield group_id, Piece(
                    doc_id, len(ids) + 1, 0, np.append(ids, TOKEN_ID_DTYPE.type(eos_id))
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_sequence_row(group_id << 32 | sequence_index, pieces)
            for group_id, group_docs in groupby(
                tokenize_batches(batches), itemgetter(0)
            )
            for sequence_index, pieces in enumerate(
                pack_online(map(itemgetter(1), group_docs), max_length)
            )
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _SEQUENCE_TYPE))

    num_groups = max(math.ceil(docs.count() / docs_per_group), 1)
    return (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("bytes"))
        .withColumn("lot", xxhash64("doc_id", "bytes"))
        .withColumn("lane", pmod("lot", lit(num_groups)).cast("int"))
        .repartitionById(min(num_groups, get_shuffle_partitions(spark)), "lane")
        .sortWithinPartitions("lane", "lot", "doc_id")
        .mapInArrow(pack_partition, from_arrow_type(_SEQUENCE_TYPE))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its sequence_id and its slice of `ids`."""
    ids = substring(
        "ids",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", ids
    )


def pack_online(documents: Iterable[Piece], max_length: int) -> Iterator[list[Piece]]:
    """Pack documents in input order, yielding each sequence once it is full and flushing open ones at the end."""
    counts = np.zeros(max_length + 1, np.int64)
    open_by_level = defaultdict(list)
    for piece in documents:
        while len(piece.ids) > max_length:
            full_piece, piece = piece.cut(max_length)
            yield [full_piece]
        level = choose_fill_level(counts, len(piece.ids))
        sequence = open_by_level[level].pop() if level else []
        counts[level] = len(open_by_level[level])
        sequence.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == max_length:
            yield sequence
        else:
            open_by_level[level].append(sequence)
            counts[level] += 1
    yield from _flush_open_sequences(
        deque(
            sequence
            for level in sorted(open_by_level)
            for sequence in open_by_level[level]
        ),
        max_length,
    )


def choose_fill_level(counts: np.ndarray, num_tokens: int) -> int:
    """Return the fill level where adding `num_tokens` minimizes the sum of squared `counts`.

    Ties go to the higher level. Level 0 (a new sequence) and the last level (a full one) are excluded from the sum.
    """
    source_counts = counts[: len(counts) - num_tokens]
    cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
    cost_delta[0] = 0
    cost_delta[:-1] += 2 * counts[num_tokens:-1] + 1
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _flush_open_sequences(
    sorted_sequences: deque[list[Piece]], max_length: int
) -> Iterator[list[Piece]]:
    """Fill the fullest open sequences with pieces from the emptiest, splitting at most one piece per sequence."""
    while sorted_sequences:
        sequence = sorted_sequences.pop()
        gap = max_length - sum(len(piece.ids) for piece in sequence)
        while sorted_sequences and gap >= _NEGLIGIBLE_PADDING_RATIO * max_length:
            head, remainder = sorted_sequences[0].pop().cut(gap)
            sequence.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                sorted_sequences[0].append(remainder)
            elif not sorted_sequences[0]:
                sorted_sequences.popleft()
        yield sequence


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return (
        sequence_id,
        b"".join(piece.ids.tobytes() for piece in pieces),
        piece_metadata,
    )
