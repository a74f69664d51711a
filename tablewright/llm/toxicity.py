"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features are 64-bit hashes of word n-grams and skip-grams, counted once per text and divided by the
fourth root of its length, so that long texts don't dominate the updates. Word prefixes are also
features, so the model generalises to word forms absent from the training data. Per-coordinate
learning rates let rare terms be learned quickly, and the L1 penalty keeps nearly all other weights
at exactly zero. Only the active coordinates are shuffled or collected.

Training is parallelised by iterative parameter mixing (McDonald, Hall and Mann, 2010): shards train
online from the same state, and Spark averages their updates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import (
    lengths_to_offsets,
    tokenize_alphanumeric,
    row_indices,
)
from tablewright.llm.frames import (
    arrow_schema,
    as_table,
    broadcast_if_small,
    select_id_and_text,
    as_long_id,
    map_slices,
    iter_slices,
    temp_table_store,
)
from tablewright.runtime import cached

# Target size of a shard, the training text processed by one task.
SHARD_BYTES = 4 << 20

_INTERCEPT = 0
_STATE_SCHEMA = "feature BIGINT, z DOUBLE, n DOUBLE"


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction settings and FTRL hyperparameters.

    ``masks`` define the n-gram and skip-gram patterns, and ``stem_letters`` the word prefix lengths.
    A coordinate's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Training
    runs for ``rounds`` rounds of ``epochs`` passes each.

    At most ``max_rows`` labelled rows are sampled by id hash. To bound the model size, only the
    ``max_weights`` coordinates with the largest absolute ``z`` are retained.
    """

    masks: tuple[str, ...] = ("1", "11", "101")
    stem_letters: tuple[int, ...] = (4, 5, 6, 7)
    alpha: float = 15.0
    beta: float = 0.5
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 4
    rounds: int = 3
    max_rows: int = 50_000
    max_weights: int = 1_000_000

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


class _FtrlState(NamedTuple):
    features: np.ndarray
    z: np.ndarray
    n: np.ndarray


def _feature_values(
    texts: pa.Array, settings: FtrlSettings, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, feature and value arrays sorted by row, limited to ``vocabulary`` if given."""
    words = tokenize_alphanumeric(texts)
    stems = (words.stems(length).grams("1") for length in settings.stem_letters)
    starts, hashes = map(np.concatenate, zip(*map(words.grams, settings.masks), *stems))
    rows = np.append(row_indices(words.bounds)[starts], np.arange(len(texts)))
    hashes = np.append(hashes.view(np.int64), np.full(len(texts), _INTERCEPT))
    codes, uniques = (
        pd.factorize(hashes)
        if vocabulary is None
        else (vocabulary.get_indexer(hashes), vocabulary)
    )
    pairs = np.sort((rows << 32 | codes)[codes >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    rows = pairs >> 32
    features = np.asarray(uniques)[pairs & 0xFFFFFFFF]
    lengths = np.maximum(np.diff(words.bounds), 1)
    return rows, features, np.where(features == _INTERCEPT, 1, lengths[rows] ** -0.25)


def _train_shard(
    shard: pa.Table, state: _FtrlState, settings: FtrlSettings
) -> _FtrlState:
    """Train online on one shard and return deltas for existing and newly active coordinates."""
    shard = shard.sort_by([(name, "ascending") for name in ("draw", "text", "label")])
    chunks = [
        _feature_values(rows["text"], settings)
        for batch in shard.to_batches()
        for rows in iter_slices(batch, "text")
    ]
    offsets = lengths_to_offsets(
        np.concatenate([np.bincount(rows) for rows, _, _ in chunks])
    )[1:-1]
    codes, features = pd.factorize(
        np.concatenate([features for _, features, _ in chunks])
    )
    values = np.concatenate([values for _, _, values in chunks])
    examples = list(
        zip(
            np.split(codes, offsets),
            np.split(values, offsets),
            shard["label"].to_pylist(),
        )
    )

    state_idx = pd.Index(state.features).get_indexer(features)
    z_before = np.append(state.z, 0)[state_idx]
    n_before = np.append(state.n, 0)[state_idx]
    z, sqrt_n = z_before.copy(), np.sqrt(n_before)
    for indices, x, label in examples * settings.epochs:
        old_z, old_sqrt_n = z[indices], sqrt_n[indices]
        weights = settings.weights(old_z, old_sqrt_n)
        gradient = ((1 + math.tanh(weights @ x / 2)) / 2 - label) * x
        sqrt_n[indices] = new_sqrt_n = np.sqrt(
            old_sqrt_n * old_sqrt_n + gradient * gradient
        )
        z[indices] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) * weights / settings.alpha
        )
    is_active = (state_idx >= 0) | (np.abs(z) > settings.l1)
    return _FtrlState(
        features[is_active],
        (z - z_before)[is_active],
        (sqrt_n**2 - n_before)[is_active],
    )


def _run_averaging_round(
    shards: DataFrame, count: int, state: _FtrlState, settings: FtrlSettings
) -> _FtrlState:
    """Run one round of parameter mixing, adding the mean of the shard deltas to the state."""
    schema = arrow_schema(_STATE_SCHEMA)
    deltas_df = (
        shards.groupBy("shard")
        .applyInArrow(
            lambda shard: as_table(_train_shard(shard, state, settings), schema),
            _STATE_SCHEMA,
        )
        .groupBy("feature")
        # Sum as decimals so the result doesn't depend on shard order.
        .agg(
            *(expr(f"double(sum({c}::DECIMAL(18, 9))) / {count} AS {c}") for c in "zn")
        )
    )
    state_df = shards.sparkSession.createDataFrame(
        as_table(state, schema), _STATE_SCHEMA
    )
    updated_state = (
        deltas_df.union(state_df)
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .orderBy(F.abs("z").desc(), "feature")
        .limit(settings.max_weights)
        .toArrow()
    )
    return _FtrlState(*(column.to_numpy() for column in updated_state.columns))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with non-zero weights indexed by feature hash; hash 0 is the intercept."""

    settings: FtrlSettings
    weights: pd.Series

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _feature_values(
            texts, self.settings, self.weights.index
        )
        margins = np.bincount(
            rows, self.weights.reindex(features).to_numpy() * values, len(texts)
        )
        return (1 + np.tanh(margins / 2)) / 2

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, score`` for every row, including duplicates, without a shuffle.

        Each row is scored independently on its full text. Null texts and texts with no words are
        scored from the intercept alone.
        """
        return map_slices(
            select_id_and_text(docs, id_col, text_col),
            lambda batch: (batch["doc_id"], self._probabilities(batch["text"])),
            "doc_id BIGINT, score DOUBLE",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents whose id has a label of 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. With no
    training data, the model has no weights and scores every text 0.5.
    """
    sampled_labels = (
        labels.select(
            as_long_id(id_col).alias("doc_id"),
            col(quote_identifier(label_col)).try_cast("double").alias("label"),
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(settings.max_rows)
    )
    state = _FtrlState(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    with temp_table_store(docs.sparkSession, "toxicity-examples") as store:
        texts = select_id_and_text(docs, id_col, text_col)
        examples = store(
            texts.join(broadcast_if_small(store(sampled_labels)), "doc_id")
        )
        n_shards = (
            examples.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // SHARD_BYTES + 1
        sharded_df = examples.withColumn(
            "shard", pmod("draw", lit(n_shards))
        ).repartition(n_shards, "shard")
        with cached(sharded_df) as shards:
            for _ in range(settings.rounds):
                state = _run_averaging_round(shards, n_shards, state, settings)
    weights = pd.Series(settings.weights(state.z, np.sqrt(state.n)), state.features)
    return ToxicityModel(settings, weights[weights != 0])
