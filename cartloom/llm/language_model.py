"""Score documents with a class-based neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. A token's
probability is the probability of its *class* given the preceding classes, from :mod:`cartloom.llm.log_bilinear`,
times its smoothed frequency within that class. The most frequent words each get their own class; the rest are
bucketed by suffix. Probabilities therefore sum to one over all training words plus one unknown word per class,
and the vocabulary is a table of arbitrary size rather than a layer of the network.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from cartloom.llm.log_bilinear import LogBilinear
from cartloom.llm.texts import (
    Tokens,
    to_list_array,
    to_struct_array,
    chunk_slices,
    map_texts,
    coalesce_text,
    split_words,
)
from cartloom.staging import checkpoint, stage

END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_CHARS = 3
# Counts are broadcast for words with at least this share of all tokens and at most this many bytes, which caps
# the broadcast at 2**20 words of 32 bytes. Counts for all other words are looked up with a join.
COMMON_SHARE = 2**-20
MAX_COMMON_WORD_BYTES = 32
SHUFFLE_BUFFER_SIZE = 2**20
MIN_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule. Each round uses a disjoint split of the texts, for one epoch in total."""

    context: int = 2
    dimensions: int = 24
    word_classes: int = 256
    ending_classes: int = 256
    noise_samples: int = 5
    rounds: int = 4
    steps_per_shuffle: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class WordClasses:
    """The words with a dedicated class (end token first) and the number of suffix buckets for all other words."""

    words: tuple[str, ...]
    n_endings: int

    def __len__(self) -> int:
        return len(self.words) + self.n_endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        suffixes = (
            pc.utf8_slice_codeunits(words, -SUFFIX_CHARS)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        suffix_buckets = (
            np.fromiter(map(zlib.crc32, np.asarray(suffixes.dictionary)), np.int64)
            % self.n_endings
        )
        word_ids = (
            pc.index_in(words, pa.array(self.words, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            word_ids >= 0,
            word_ids,
            len(self.words) + suffix_buckets[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` per training ``word``, corpus totals, smoothed class counts and the network."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    classes: WordClasses
    class_counts: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Compute word counts and train the network on every token of the documents.

    Training uses parameter averaging: in each round, every task starts from the same weights and takes gradient
    steps on its partition, then the results are averaged, weighted by token count. The weights therefore depend
    slightly on the partitioning; the counts do not. Null texts are treated as empty and duplicate rows are each
    counted. With no documents, the class distribution is uniform.
    """
    texts = docs.select("doc_id", coalesce_text().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
    )
    n_tokens = counts.totals["tokens"] or 0

    common_words = counts.frame.filter(
        _is_common(n_tokens) & (col("word") != END_TOKEN)
    )
    top_words = (
        common_words.orderBy(desc("count"), "word")
        .limit(config.word_classes - 1)
        .collect()
    )
    classes = WordClasses(
        (END_TOKEN, *(row.word for row in top_words)), config.ending_classes
    )
    word_class = map_texts(lambda words: pa.array(classes.of(words)), "bigint", "word")
    class_totals = (
        counts.frame.withColumn("class", word_class)
        .groupBy("class")
        .agg(F.sum("count"), count("*"))
    )
    class_counts = np.where(np.arange(len(classes)) < len(classes.words), 0, SMOOTHING)
    for class_id, token_count, vocab_size in class_totals.collect():
        class_counts[class_id] += token_count + SMOOTHING * vocab_size
    class_counts = np.maximum(class_counts, SMOOTHING)

    frequencies = class_counts / class_counts.sum()
    network = LogBilinear.initial(
        frequencies, config.context, config.dimensions, config.seed
    )
    assigned_round = pmod(
        xxhash64(lit(config.seed), "doc_id", "text"), lit(config.rounds)
    )
    for round_idx in range(config.rounds):
        network = _train_round(
            texts.filter(assigned_round == round_idx),
            network,
            classes,
            frequencies,
            config,
            round_idx,
        )
    return LanguageModel(
        counts.frame, n_tokens, counts.n_rows, classes, class_counts, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full text of each row, returning the ``keep`` columns and the following.

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them are in the training vocabulary.
    - ``base_score``: the text's log10 probability under a unigram model with additive smoothing of 0.1.
    - ``score``: its log10 probability under the full model.
    - ``perplexity``: ``10 ** (-score / n_tokens)``.

    A null or empty text is a single end token. Rows are scored independently, even with null or duplicate ids.
    Columns in ``keep`` that have one of these names are overwritten. Empty input returns no rows.
    """
    common_counts = (
        model.counts.filter(_is_common(model.n_tokens)).toArrow().combine_chunks()
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (common_counts, model.classes, model.class_counts, model.network)
    )
    schema = "n_tokens bigint, n_known bigint, log_counts double, log_classes double, rare_words array<string>"
    scores = map_texts(lambda texts: _score_texts(texts, *model_bc.value), schema)
    scored_df = checkpoint(
        docs.select(struct(*keep).alias("kept"), scores.alias("scores"))
        .select("kept", "scores.*")
        .withColumn("row", monotonically_increasing_id())
    )
    # Rare words were scored as out-of-vocabulary above. Correct the score for those seen in training.
    corrections_df = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(model.counts.filter(~_is_common(model.n_tokens)).hint("merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + coalesce("gain", lit(0.0))
    score = log_counts + col("log_classes")
    score_cols = {
        "n_tokens": n_tokens,
        "n_known": col("n_known") + coalesce("n_rare", lit(0)),
        "base_score": log_counts
        - n_tokens * math.log10(model.n_tokens + SMOOTHING * (model.n_words + 1)),
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
    }
    passthrough_cols = {
        name: col("kept")[name] for name in keep if name.lower() not in score_cols
    }
    joined_df = scored_df.join(corrections_df.hint("merge"), "row", "left")
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | score_cols).items()
        )
    )


def tokenise(texts: pa.Array) -> Tokens:
    """Split each text into lowercased words and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    ids = np.insert(words.ids, np.cumsum(words.count()), len(words.vocabulary))
    return Tokens(
        vocabulary, ids, np.repeat(np.arange(len(texts)), words.count() + 1), len(texts)
    )


def _is_common(n_tokens: int) -> Column:
    return (col("count") >= math.ceil(n_tokens * COMMON_SHARE)) & (
        octet_length("word") <= MAX_COMMON_WORD_BYTES
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(tokens: Tokens) -> pa.Table:
        counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
        return pa.table({"word": tokens.vocabulary, "count": counts}).filter(counts > 0)

    for batch in batches:
        counts = pa.concat_tables(
            count_tokens(tokenise(batch["text"][chunk]))
            for chunk in chunk_slices(batch["text"])
        )
        totals = counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _build_examples(
    tokens: Tokens, classes: WordClasses, context_size: int
) -> np.ndarray:
    """Build one column per token: its class, then the preceding classes. Texts are left-padded with end tokens."""
    symbols = classes.of(tokens.vocabulary)[tokens.ids]
    lengths = tokens.count()
    positions = np.arange(len(symbols)) - (np.cumsum(lengths) - lengths)[tokens.owners]
    return np.stack(
        [
            np.where(positions >= lag, np.roll(symbols, lag), 0)
            for lag in range(context_size + 1)
        ]
    )


def _shuffled_batches(
    examples: Iterator[np.ndarray], max_steps: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield up to ``max_steps`` (contexts, symbols) mini-batches per buffer of about ``SHUFFLE_BUFFER_SIZE`` examples."""
    for first_chunk in examples:
        chunks = [first_chunk]
        while (
            sum(c.shape[1] for c in chunks) < SHUFFLE_BUFFER_SIZE
            and (next_chunk := next(examples, None)) is not None
        ):
            chunks.append(next_chunk)
        buffer = np.hstack(chunks)
        permutation = rng.permutation(buffer.shape[1])
        for batch_indices in np.array_split(
            permutation, min(max_steps, math.ceil(len(permutation) / MIN_BATCH_SIZE))
        ):
            batch = buffer.take(batch_indices, axis=1)
            yield batch[1:], batch[0]


def _train_round(
    texts: DataFrame,
    network: LogBilinear,
    classes: WordClasses,
    frequencies: np.ndarray,
    config: TrainingConfig,
    round_idx: int,
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [config.seed, round_idx, TaskContext.get().partitionId()]
        )
        text_chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )
        examples = (
            _build_examples(tokenise(text_chunk), classes, config.context)
            for text_chunk in text_chunks
        )
        mini_batches = _shuffled_batches(examples, config.steps_per_shuffle, rng)
        learning_rate = config.learning_rate / (1 + round_idx)
        local_network, n_examples = network.fitted(
            mini_batches, frequencies, config.noise_samples, learning_rate, rng
        )
        if n_examples:
            yield pa.record_batch(
                {"n_examples": [n_examples], "weights": [local_network.flat()]}
            )

    partition_weights = texts.select("text").mapInArrow(
        train_partition, "n_examples bigint, weights array<float>"
    )
    avg_weights = (
        partition_weights.select(
            "n_examples", posexplode("weights").alias("index", "weight")
        )
        .groupBy("index")
        .agg(expr("sum(n_examples * double(weight)) / sum(n_examples) AS weight"))
        .toArrow()
    )
    return (
        network.with_flat(avg_weights.sort_by("index")["weight"].to_numpy())
        if len(avg_weights)
        else network
    )


def _score_texts(
    texts: pa.Array,
    common_counts: pa.Table,
    classes: WordClasses,
    class_counts: np.ndarray,
    network: LogBilinear,
) -> pa.Array:
    """Return each text's partial score sums and the words that are missing from the broadcast counts."""
    tokens = tokenise(texts)
    counts = (
        common_counts["count"]
        .take(pc.index_in(tokens.vocabulary, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[tokens.ids]
    examples = _build_examples(tokens, classes, len(network.positions))
    log_classes = (
        network.log_probabilities(examples[1:], examples[0])
        - np.log(class_counts)[examples[0]]
    )
    return to_struct_array(
        {
            "n_tokens": tokens.count(),
            "n_known": tokens.count(~is_rare),
            "log_counts": tokens.total(np.log10(counts + SMOOTHING)),
            "log_classes": np.bincount(tokens.owners, log_classes, len(texts))
            / math.log(10),
            "rare_words": to_list_array(
                tokens.vocabulary.take(tokens.ids[is_rare]), tokens.count(is_rare)
            ),
        }
    )
