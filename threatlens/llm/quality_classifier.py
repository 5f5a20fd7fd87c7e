"""Quality classifier based on a byte-level convolutional network, trained and applied on Spark.

Training uses local Adam with federated averaging (see McMahan and others, "Communication-efficient
learning of deep networks from decentralized data", 2017). The examples are hash-partitioned into
shards. In each round, every shard runs several optimizer steps from the shared weights, and Spark
averages the results. No text is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.byte_network import ByteNetwork
from threatlens.llm.frames import (
    Arrays,
    Batches,
    group_offsets,
    map_texts,
    pack_rows,
    sum_over_partitions,
    unpack_rows,
    rebatch_by_group,
)
from threatlens.operators.scaling import MAX_BROADCAST_ROWS, top_n_per_group
from threatlens.session import checkpoint

_SHARD_ROWS = 512
_BATCH_ROWS = 16
_STEPS_PER_ROUND = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network and its mean training loss per round."""

    network: ByteNetwork
    losses: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 4096,
        rounds: int = 8,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the full text of up to ``max_examples`` labeled documents.

        Documents are sampled by a hash of their id. Labels are 0 or 1; null labels, null ids and
        labels with no matching document are ignored. Examples are deduplicated by id, using the
        mean label and the first text in sort order. With no examples, every text scores 0.5.
        """
        if max_examples > MAX_BROADCAST_ROWS:
            raise ValueError(f"At most {MAX_BROADCAST_ROWS} examples can be drawn.")
        texts = pack_rows(docs, text_column).select(
            F.col("row")[id_column].alias("id"), "text"
        )
        sampled_labels = checkpoint(
            labels.select(labels[id_column], labels[label_column].cast("double"))
            .toDF("id", "label")
            .dropna()
            .groupBy("id")
            .agg(F.avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .withColumn("draw", F.xxhash64("id", F.lit(seed)))
            .orderBy("draw", "id")
            .limit(max_examples)
        )
        network, losses = ByteNetwork.untrained(seed), []
        if not (n_shards := math.ceil(sampled_labels.count() / _SHARD_ROWS)):
            return cls(network)
        shards = checkpoint(
            top_n_per_group(
                texts.join(F.broadcast(sampled_labels), "id"), ["id"], ["text"]
            )
            .withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", "draw")
            .select("shard", "text", "label")
        )
        for round_idx in range(rounds):
            learning_rate = _LEARNING_RATE * (1 - round_idx / rounds)
            network, loss = _run_training_round(
                shards, network, learning_rate, (seed, round_idx)
            )
            losses.append(loss)
        return cls(network, tuple(losses))

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Replace ``text_column`` with ``score`` (the probability of label 1) and ``predicted``.

        ``predicted`` is 1 if the score is at least ``threshold``, else 0. The score depends only on
        the text, and all empty texts get the same score. No shuffle is required.
        """
        network = self.network

        def score_batch(texts: pa.Array) -> Arrays:
            return [network.probabilities(texts)]

        predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
        return unpack_rows(
            map_texts(pack_rows(docs, text_column), score_batch, "score double"),
            "score",
            predicted,
        )


def _run_training_round(
    shards: DataFrame, network: ByteNetwork, learning_rate: float, seed: tuple[int, ...]
) -> tuple[ByteNetwork, float]:
    """Train each shard locally, then average the weights and losses, weighted by row count."""

    def train_shards(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_group(batches, "shard"):
            offsets = group_offsets(batch["shard"].to_numpy())
            for shard in map(batch.slice, offsets[:-1], np.diff(offsets)):
                weights, loss = _run_adam_steps(
                    network, shard, learning_rate, np.random.default_rng(seed)
                )
                yield shard.num_rows * np.concatenate([weights, [loss, 1]])

    sums = sum_over_partitions(shards, train_shards, (len(network.flat()) + 2,))
    means = sums / sums[-1]
    return network.with_weights(means[:-2].astype(np.float32)), float(means[-2])


def _run_adam_steps(
    initial_network: ByteNetwork,
    shard: pa.RecordBatch,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    weights = initial_network.flat()
    network = initial_network.with_weights(weights)
    first_moment = np.zeros(len(weights))
    second_moment = np.zeros(len(weights))
    losses = []
    batch_indices = np.resize(
        rng.permutation(shard.num_rows), (_STEPS_PER_ROUND, _BATCH_ROWS)
    )
    for step, batch in enumerate(map(shard.take, batch_indices), 1):
        loss, gradient = network.gradient(batch["text"], batch["label"].to_numpy())
        flat_gradient = gradient.flat()
        first_moment += (1 - _MOMENTUM) * (flat_gradient - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (flat_gradient**2 - second_moment)
        # Skip bias correction for the first moment, which acts as a warmup in each round.
        update = first_moment / (
            np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-6
        )
        weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
        losses.append(loss)
    return weights, float(np.mean(losses))
