"""Document-level text statistics and the derived ratios used for quality scoring."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, log, log1p

from staypower.llm.hashing import hash_windows, hash_words
from staypower.llm.tasks import apply_text_udf
from staypower.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_WHITESPACE = string.whitespace.encode()
_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
# UTF-8 encodes a non-ASCII character as a leading byte plus continuation bytes. It counts as one letter.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
# Maps letters to "a", sentence terminators to "." and whitespace to " ".
_CHAR_CLASS_TABLE = bytes.maketrans(
    _LETTERS + b"!?" + _WHITESPACE,
    b"a" * len(_LETTERS) + b".." + b" " * len(_WHITESPACE),
)


class TextCounts(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # duplicates of an earlier line
    n_repeat_words: (
        int  # words covered by a repeated 8-gram, including its first occurrence
    )
    n_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_sentences: (
        int  # words that end in a letter followed by a single sentence terminator
    )
    n_bare_words: int  # words that end in a letter
    n_stutters: int  # words identical to the previous word
    n_distinct_words: int
    n_distinct_pairs: int
    n_top_word: int  # occurrences of the most frequent word


def count_text(text: bytes) -> TextCounts:
    """Compute the counts for a UTF-8 text. All counts are zero for an empty text."""
    word_hashes = hash_words(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_classes = text.translate(_CHAR_CLASS_TABLE, _UTF8_CONTINUATION_BYTES) + b" "
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    return TextCounts(
        n_words=len(word_hashes),
        word_chars=len(char_classes) - char_classes.count(b" "),
        n_symbols=_count_bytes(text, SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_hashes),
        n_lines=len(lines),
        n_letters=char_classes.count(b"a"),
        n_capitals=_count_bytes(text, _UPPERCASE),
        n_digits=_count_bytes(text, _DIGITS),
        n_exclamations=text.count(b"!"),
        n_sentences=char_classes.count(b"a. "),
        n_bare_words=char_classes.count(b"a "),
        n_stutters=np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        n_distinct_words=len(word_counts),
        n_distinct_pairs=len(
            np.unique(hash_windows(word_hashes, 2), return_counts=True)[1]
        ),
        n_top_word=word_counts.max(initial=0),
    )


def text_counts() -> Column:
    """Return a struct column with the `TextCounts` of each row's `text`."""
    return apply_text_udf(
        count_text, pa.struct([(name, pa.int64()) for name in TextCounts._fields])
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Materialize doc_id and `counts`, so that fitting and scoring share a single scan of the texts."""
    return materialize(docs.select("doc_id", text_counts().alias("counts")))


class TextRatios(NamedTuple):
    """Length-normalized text metrics."""

    word_length: Column
    symbols: Column
    letters: Column
    capitals: Column
    digits: Column
    exclamations: Column
    sentences: Column
    bare_words: Column
    stutters: Column
    repeats: Column
    dup_lines: Column
    top_word: Column
    distinct_pairs: Column
    variety: Column


def compute_text_ratios(counts: Column) -> TextRatios:
    """Compute ratios from a `TextCounts` struct. A ratio with a zero denominator is 0."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return TextRatios(
        word_length=safe_ratio("word_chars", "n_words"),
        symbols=safe_ratio("n_symbols", "n_words"),
        letters=safe_ratio("n_letters", "word_chars"),
        capitals=safe_ratio("n_capitals", "n_letters"),
        digits=safe_ratio("n_digits", "word_chars"),
        exclamations=safe_ratio("n_exclamations", "n_words"),
        sentences=safe_ratio("n_sentences", "n_words"),
        bare_words=safe_ratio("n_bare_words", "n_words"),
        stutters=safe_ratio("n_stutters", "n_words"),
        repeats=safe_ratio("n_repeat_words", "n_words"),
        dup_lines=safe_ratio("n_dup_lines", "n_lines"),
        top_word=safe_ratio("n_top_word", "n_words"),
        distinct_pairs=safe_ratio("n_distinct_pairs", "n_words"),
        variety=log1p(counts["n_distinct_words"]) / log(counts["n_words"] + 2),
    )


def _count_bytes(text: bytes, byte_values: bytes) -> int:
    return len(text) - len(text.translate(None, byte_values))


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    _, ngram_ids, counts = np.unique(
        hash_windows(word_hashes, REPEAT_WINDOW_WORDS),
        return_inverse=True,
        return_counts=True,
    )
    starts = np.flatnonzero(counts[ngram_ids] > 1)
    return np.minimum(
        np.diff(starts, append=len(word_hashes)), REPEAT_WINDOW_WORDS
    ).sum()
