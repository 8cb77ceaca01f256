"""Helpers for Spark text columns and for processing Arrow text arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20


def coalesce_text(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(coalesce_text(column), lit(WORD_PATTERN)).cast("long")


def text_digest(column: str = "text") -> Column:
    """Return a text's 32-byte SHA-256 digest, for use as a join or grouping key. Null is treated as empty."""
    return unhex(sha2(coalesce_text(column), 256))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``CHUNK_BYTES`` each. A single text is never split, however long."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, column: str = "text"
) -> Column:
    """Apply ``function`` as an Arrow UDF. It receives chunks of non-null texts and returns one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, result_type)(coalesce_text(column))


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(dict(fields)).to_struct_array()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a text batch, in order: token ``i`` is ``vocabulary[ids[i]]`` in text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Tokens:
        """Build from one token list per text, dropping empty and whitespace-only tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        text_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[ids]
        return cls(
            encoded.dictionary,
            ids[is_non_blank],
            text_indices[is_non_blank],
            len(token_lists),
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the tokens in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum token values per text, given one value for each vocabulary entry."""
        values = np.asarray(vocab_values).astype(np.float64)
        return np.bincount(self.owners, values[self.ids], self.n_texts).astype(
            np.float64
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    return Tokens.of(pc.ascii_split_whitespace(texts))
