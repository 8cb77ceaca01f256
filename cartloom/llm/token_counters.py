"""Token counters, each with a version that identifies the tokenizer's exact vocabulary."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Sized
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from cartloom.llm.texts import map_texts, word_count

# Pre-tokenization regex for byte-level BPE vocabularies stored as merge ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RUN_CHARS = 25_000


class TokenCounter(NamedTuple):
    """A tokenizer version and an expression that counts the tokens in the ``text`` column."""

    version: str
    n_tokens: Column


def make_word_counter() -> TokenCounter:
    """Create a counter for words delimited by ASCII whitespace."""
    return TokenCounter("words", word_count())


def load_token_counter(
    spark: SparkSession, path: str, split_pattern: str = SPLIT_PATTERN
) -> TokenCounter:
    """Create a counter from a local ``.tiktoken``, ``.json`` or ``.model`` file, broadcast to the executors.

    The version is the file name plus a hash of the tokenizer definition. No special tokens are added, and any
    that appear in the input are encoded as ordinary text. The tokenizer libraries stall on very long runs of
    whitespace or non-whitespace, so runs over 25,000 characters are encoded in chunks of that length. Nothing
    is truncated.
    """
    file = Path(path)
    loaders = {
        ".tiktoken": _load_tiktoken_encoder,
        ".json": _load_huggingface_encoder,
        ".model": _load_sentencepiece_encoder,
    }
    if file.suffix not in loaders:
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(loaders)}, got {path}"
        )
    loader = loaders[file.suffix]
    content = file.read_bytes()
    definition = (
        (content, split_pattern.encode())
        if loader is _load_tiktoken_encoder
        else (content,)
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    encoder_cache = []

    def count_tokens(texts: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(loader(*broadcast_definition.value))
        return pa.array(
            (
                sum(len(encoder_cache[0](chunk)) for chunk in _split_long_runs(text))
                for text in texts.to_pylist()
            ),
            pa.int64(),
        )

    version = f"{file.name}@{hashlib.sha256(b''.join(definition)).hexdigest()[:12]}"
    return TokenCounter(version, map_texts(count_tokens, "bigint"))


def _split_long_runs(text: str) -> list[str]:
    if len(text) <= MAX_RUN_CHARS:
        return [text]
    runs = re.finditer(
        rf"(?<!\S)\S{{{MAX_RUN_CHARS},}}|(?<!\s)\s{{{MAX_RUN_CHARS},}}", text
    )
    split_offsets = [
        offset
        for run in runs
        for offset in range(run.start() + MAX_RUN_CHARS, run.end(), MAX_RUN_CHARS)
    ]
    return [
        text[start:stop] for start, stop in pairwise([0, *split_offsets, len(text)])
    ]


# Import tokenizer libraries lazily, so that only the one for the given file format has to be installed.
def _load_tiktoken_encoder(
    content: bytes, split_pattern: bytes
) -> Callable[[str], Sized]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=split_pattern.decode(),
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def _load_huggingface_encoder(content: bytes) -> Callable[[str], Sized]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def _load_sentencepiece_encoder(content: bytes) -> Callable[[str], Sized]:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode
