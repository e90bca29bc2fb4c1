"""Score documents with a neural language model trained on the corpus itself.

Text is tokenised into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The vocabulary grows with the
corpus, so the model predicts *units*: the most frequent words get their own unit, and the rest are grouped by suffix.
A word's probability is that of its unit under ``log_bilinear``, times its add-one smoothed share of the unit's exact
corpus counts. Each suffix class reserves one pseudo-count for unseen words, so probabilities sum to one in any context.

Word counts are stored in a DataFrame. A bounded number of frequent words is broadcast, and only the remaining words are
joined to the counts, which keeps hot keys out of the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column
from tripledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    row_sums,
    to_struct_array,
)
from tripledger.llm.log_bilinear import BOUNDARY, LogBilinear, Trainer
from tripledger.llm.tasks import (
    prepare_session,
    batched_udf,
    iter_batch_slices,
    to_valid_text,
)
from tripledger.llm.words import WordSpans, split_words
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.sizes import get_shuffle_partitions
from tripledger.scratch import materialize

_SUFFIX_BYTES = 3
_UNIT_DTYPE = np.dtype("<u2")
_COUNTED_AT_ONCE = 1 << 21
_COPIES_AT_ONCE = 1 << 12
_ENCODED_SCHEMA = "units binary, n_frequent long, log_counts double, rare array<long>"

# Weights are averaged as fixed-point integers at this scale, so their sum does not depend on task order.
_WEIGHT_SCALE = 1 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    word_units: int = 255
    ending_units: int = 255
    context: int = 3
    width: int = 12
    noise_units: int = 8
    warm_up_tokens: int = 1 << 18
    """Approximate sample size for the initial ``warm_up_passes``, which give all tasks the same starting model."""
    warm_up_passes: int = 2
    shard_tokens: int = 1 << 21
    """Shard size for the single pass over all training documents after warm-up. The shard models are averaged."""
    warm_up_rate: float = 0.15
    rate: float = 0.02
    broadcast_words: int = 1 << 19
    """Maximum number of frequent words whose counts are broadcast. Does not affect the result."""

    def __post_init__(self):
        if (
            self.word_units + self.ending_units + 2 > 1 << 16
            or self.broadcast_words < self.word_units
        ):
            raise ValueError(
                "there may be 65,536 units at most, and the words among them must be broadcast"
            )


class Lexicon(NamedTuple):
    """Training vocabulary broadcast to all tasks. Unit order is EOS, words, suffixes, then a catch-all suffix class."""

    words: pd.Index
    counts: np.ndarray
    word_units: int
    endings: pd.Index
    unit_shares: np.ndarray
    """Sum of each unit's add-one smoothed word counts, plus one if the unit covers unseen words."""
    n_documents: int
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Output columns: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability under the trained
    model) and per-token ``perplexity``. Null or empty text yields only the EOS token. A null ``held_out`` is treated
    as false. Duplicate rows are each counted and scored. With no training rows, ``n_known`` and ``base_score`` are
    zero. Words are identified by 64-bit hashes. The result does not depend on input partitioning.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    texts = docs.select(
        column(id_column).alias("id"),
        held_out.eqNullSafe(True).alias("held_out"),
        to_valid_text(text_column).alias("text"),
    )
    counts = materialize(_count_words(texts.where("NOT held_out")))
    lexicon = _collect_lexicon(counts, texts.where("NOT held_out").count(), settings)

    encode_udf = batched_udf(
        spark,
        partial(_encode, shared=spark.sparkContext.broadcast(lexicon)),
        _ENCODED_SCHEMA,
    )
    tokens_df = texts.select("id", "held_out", encode_udf("text").alias("tokens"))
    encoded_df = materialize(
        tokens_df.select(
            "id", "held_out", "tokens.*", F.monotonically_increasing_id().alias("row")
        )
    )
    model = _train(encoded_df.where("NOT held_out"), lexicon, settings)

    score_udf = batched_udf(
        spark,
        partial(_score_units, model=model, unit_shares=lexicon.unit_shares),
        "double",
    )
    n_tokens = (F.length("units") / _UNIT_DTYPE.itemsize).cast("long")
    scored_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "unit_score": score_udf("units")}
    ).drop("units", "rare")
    log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0.0))
    score = log_counts + F.col("unit_score")
    return scored_df.join(
        _aggregate_rare_words(encoded_df, counts), "row", "left"
    ).select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _encode_suffixes(words: WordSpans, indices: np.ndarray | slice) -> np.ndarray:
    """Encode the trailing bytes of each selected word as an integer."""
    lengths = words.lengths[indices]
    last_positions = words.starts[indices] + lengths - 1
    suffixes = np.zeros(len(lengths), np.int32)
    for offset in range(_SUFFIX_BYTES):
        suffixes = suffixes << 8 | words.data.take(
            last_positions - offset, mode="clip"
        ) * (lengths > offset)
    return suffixes


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` and suffix (``ending``) of each ``word`` hash, pre-aggregating before the shuffle."""

    def aggregate_counts(
        hashes: list[np.ndarray], suffixes: list[np.ndarray]
    ) -> pa.RecordBatch:
        codes, unique_hashes = pd.factorize(np.concatenate(hashes).view(np.int64))
        word_suffixes = np.zeros(len(unique_hashes), np.int32)
        word_suffixes[codes] = np.concatenate(suffixes)
        return pa.record_batch(
            {
                "word": unique_hashes,
                "ending": word_suffixes,
                "count": np.bincount(codes),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, suffixes = [], []
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = split_words(pc.ascii_lower(chunk))
            hashes.append(words.hashes())
            suffixes.append(_encode_suffixes(words, slice(None)))
            if sum(map(len, hashes)) >= _COUNTED_AT_ONCE:
                yield aggregate_counts(hashes, suffixes)
                hashes, suffixes = [], []
        if hashes:
            yield aggregate_counts(hashes, suffixes)

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "word long, ending int, count long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _collect_lexicon(
    counts: DataFrame, n_documents: int, settings: ModelSettings
) -> Lexicon:
    """Collect a bounded summary of the counts to the driver: totals and the most frequent words and suffixes."""
    frequency_bin = F.floor(4 * F.log2("count"))
    histogram_df = counts.groupBy(frequency_bin.alias("band")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    bins, words_per_bin, tokens_per_bin = (
        col.to_numpy()
        for col in histogram_df.toArrow().sort_by([("band", "descending")]).columns
    )
    n_words = int(tokens_per_bin.sum())
    n_distinct = int(words_per_bin.sum())
    broadcast_bins = bins[np.cumsum(words_per_bin) <= settings.broadcast_words].tolist()
    frequent_words = (
        counts.where(frequency_bin.isin(broadcast_bins))
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    if len(frequent_words) < min(settings.word_units, n_distinct):
        frequent_words = (
            counts.orderBy(F.desc("count"), "word").limit(settings.word_units).toArrow()
        )
    top_words = frequent_words[: settings.word_units]

    remaining_words_df = counts.where(
        ~F.col("word").isin(top_words["word"].to_pylist())
    )
    suffix_counts_df = remaining_words_df.groupBy("ending").agg(
        F.sum(F.col("count") + 1).alias("share")
    )
    top_suffixes = (
        suffix_counts_df.orderBy(F.desc("share"), "ending")
        .limit(settings.ending_units)
        .toArrow()
    )
    word_shares = top_words["count"].to_numpy() + 1
    suffix_shares = top_suffixes["share"].to_numpy()
    other_share = n_words + n_distinct - word_shares.sum() - suffix_shares.sum()
    return Lexicon(
        words=pd.Index(frequent_words["word"].to_numpy()),
        counts=frequent_words["count"].to_numpy(),
        word_units=len(top_words),
        endings=pd.Index(top_suffixes["ending"].to_numpy()),
        unit_shares=np.concatenate(
            [[n_documents + 1], word_shares, suffix_shares + 1, [other_share + 1]]
        ),
        n_documents=n_documents,
        n_tokens=n_words + n_documents,
        n_distinct=n_distinct + (n_documents > 0),
    )


def _encode(texts: pa.Array, shared: Broadcast) -> pa.Array:
    """Encode each text as unit ids, partial sums for its EOS token and frequent words, and its rare word hashes."""
    lexicon: Lexicon = shared.value
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes().view(np.int64)
    ranks = lexicon.words.get_indexer(hashes)
    rare_indices = np.flatnonzero(ranks < 0)
    suffix_word_indices = np.flatnonzero((ranks < 0) | (ranks >= lexicon.word_units))
    rare_offsets = np.searchsorted(rare_indices, words.bounds)

    units = (1 + ranks).astype(_UNIT_DTYPE)
    suffix_classes = lexicon.endings.get_indexer(
        _encode_suffixes(words, suffix_word_indices)
    ) % (len(lexicon.endings) + 1)
    units[suffix_word_indices] = 1 + lexicon.word_units + suffix_classes
    log_counts = np.log10(lexicon.counts[ranks[ranks >= 0]] + 1)
    return to_struct_array(
        units=to_binary_array(
            np.insert(units, words.bounds[1:], BOUNDARY),
            words.bounds + np.arange(len(texts) + 1),
        ),
        n_frequent=np.diff(words.bounds - rare_offsets) + (lexicon.n_documents > 0),
        log_counts=row_sums(log_counts, words.bounds - rare_offsets)
        + math.log10(lexicon.n_documents + 1),
        rare=to_list_array(hashes[rare_indices], rare_offsets),
    )


def _aggregate_rare_words(encoded_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each row's partial sums for non-broadcast words. Decimals make the sum independent of row order."""
    occurrences_df = encoded_df.select("row", F.explode("rare").alias("word"))
    matched_df = join_lookup(
        occurrences_df, counts.select("word", "count"), ["word"], "inner"
    )
    log_count_sum = F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 15)")).cast(
        "double"
    )
    return matched_df.groupBy("row").agg(
        F.count("*").alias("n_rare"), log_count_sum.alias("log_rare_counts")
    )


def _unpack_units(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(rows)
    return data.view(_UNIT_DTYPE), offsets // _UNIT_DTYPE.itemsize


def _train(
    encoded_df: DataFrame, lexicon: Lexicon, settings: ModelSettings
) -> LogBilinear:
    model = LogBilinear(lexicon.unit_shares, settings.context, settings.width)
    documents = _assign_shuffle_keys(encoded_df)
    sample_df = documents.where(
        F.pmod("lot", F.lit(max(1, lexicon.n_tokens // settings.warm_up_tokens))) == 0
    )
    passes_df = sample_df.select(
        "lot",
        "units",
        F.explode(F.lit(list(range(settings.warm_up_passes)))).alias("pass"),
    )
    warm_up_df = passes_df.select(F.xxhash64("lot", "pass").alias("lot"), "units")
    model = _averaged_pass(
        warm_up_df, 1, model, settings.noise_units, settings.warm_up_rate
    )
    shards = max(1, math.ceil(lexicon.n_tokens / settings.shard_tokens))
    return _averaged_pass(documents, shards, model, settings.noise_units, settings.rate)


def _assign_shuffle_keys(encoded_df: DataFrame) -> DataFrame:
    """Return each row's ``units`` with a distinct shuffle key (``lot``) that is independent of partitioning.

    Duplicate rows would share a key and skew one task, so they are counted, regenerated in chunks and salted by index.
    """
    documents = encoded_df.select(F.xxhash64("id", "units").alias("lot"), "units")
    duplicate_keys_df = materialize(
        documents.groupBy("lot").count().where("count > 1").select("lot")
    )
    if duplicate_keys_df.isEmpty():
        return documents
    unique_df, duplicates_df = (
        join_lookup(documents, duplicate_keys_df, ["lot"], how)
        for how in ("left_anti", "left_semi")
    )
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_AT_ONCE))
    )
    chunks_df = (
        duplicates_df.groupBy("lot", "units").count().withColumn("first", chunk_starts)
    )
    copy_indices = F.explode(
        F.sequence("first", F.least(F.col("first") + _COPIES_AT_ONCE, "count") - 1)
    )
    copies_df = chunks_df.repartition(
        get_shuffle_partitions(chunks_df), "lot", "first"
    ).withColumn("copy", copy_indices)
    return unique_df.unionByName(
        copies_df.select(F.xxhash64("lot", "copy").alias("lot"), "units")
    )


def _averaged_pass(
    documents: DataFrame, shards: int, model: LogBilinear, noise_units: int, rate: float
) -> LogBilinear:
    """Train a model copy on each shard in shuffle key order, then average the copies weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            model, noise_units, rate, seed=TaskContext.get().partitionId()
        )
        for batch in batches:
            for row_slice in iter_batch_slices(batch["units"]):
                trainer.learn(*_unpack_units(batch["units"][row_slice]))
        if trainer.tokens:
            weights = np.rint(trainer.model.weights * _WEIGHT_SCALE).astype(np.int64)
            yield pa.record_batch({"tokens": [trainer.tokens], "weights": [weights]})

    sharded_df = documents.repartition(shards, "lot").sortWithinPartitions("lot")
    shard_models_df = sharded_df.mapInArrow(
        train_partition, "tokens long, weights array<long>"
    )
    weights_df = shard_models_df.select(
        F.col("tokens").cast("decimal(18, 0)"),
        F.posexplode("weights").alias("place", "weight"),
    )
    weighted_mean = (F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).cast(
        "double"
    ) / _WEIGHT_SCALE
    mean_weights = (
        weights_df.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        model.with_weights(mean_weights["weight"].to_numpy())
        if len(mean_weights)
        else model
    )


def _score_units(
    rows: pa.Array, model: LogBilinear, unit_shares: np.ndarray
) -> pa.Array:
    """Sum log10(unit probability / unit share) per text. Adding the log word counts gives the final score."""
    units, offsets = _unpack_units(rows)
    log_ratios = (
        model.log_probabilities(model.contexts(units, offsets), units)
        - np.log(unit_shares)[units]
    )
    return pa.array(row_sums(log_ratios, offsets) / math.log(10))
