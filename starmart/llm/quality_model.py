"""Document quality by a byte-level convolutional network in numpy.

A document is covered by overlapping chunks of bytes.  Learned filters slide
over each chunk, the strongest response of each filter is kept, and the mean of
these responses over all chunks gives one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 512, 384
WIDTH, FILTERS = 8, 12
# Chunks that are scored together.
CHUNK_BLOCK = 256
# The network is fitted to at most so many labelled texts, chosen by a hash of the
# row, so that copies count by their share.  Longer texts than PASSAGES passages are
# learned from so many passages, spread evenly from their first to their last character.
TRAINING_ROWS = 3000
PASSAGES, PASSAGE_CHARACTERS = 10, 2000


def chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks that cover all bytes of a text; an empty text is one empty chunk."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    count = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    padded = np.zeros(CHUNK + STEP * (count - 1), np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """Filters over bytes, max-pooled by chunk, averaged, and a logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = draw.normal(0, 0.3, FILTERS)
        self.bias = np.zeros(1)

    def pool(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, at least 0, and its place."""
        response = self._responses(parts)
        best = response.max(axis=1)
        return np.maximum(best, 0), (response == best[:, None]).argmax(axis=1)

    def _responses(self, parts: np.ndarray) -> np.ndarray:
        """The response of each filter at every byte of each chunk where it fits."""
        last = CHUNK - WIDTH + 1
        places = parts.astype(np.intp)
        response = self.filters[0].take(places[:, :last], axis=0)
        for offset in range(1, WIDTH):
            response += self.filters[offset].take(places[:, offset:last + offset], axis=0)
        return response

    def probability(self, text: str | None) -> float:
        """Probability of label 1 for a whole text."""
        parts, total = chunks(text), np.zeros(FILTERS)
        for at in range(0, len(parts), CHUNK_BLOCK):
            best = self._responses(parts[at:at + CHUNK_BLOCK]).max(axis=1)
            total += np.maximum(best, 0).sum(axis=0)
        return float(_sigmoid(total / len(parts) @ self.weights + self.bias)[0])

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        """Minimise the log loss with Adam."""
        draw = np.random.default_rng(seed)
        parameters = [self.filters, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(texts)), -(-len(texts) // batch)):
                step += 1
                slopes = self._slopes([chunks(texts[row]) for row in rows], labels[rows])
                for value, slope, (mean, square) in zip(parameters, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _slopes(self, parts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(part) for part in parts])
        document = np.repeat(np.arange(len(parts)), sizes)
        together = np.concatenate(parts)
        pooled, places = self.pool(together)
        features = np.zeros((len(parts), FILTERS))
        np.add.at(features, document, pooled / sizes[document, None])
        error = (_sigmoid(features @ self.weights + self.bias) - labels) / len(labels)
        inner = (error / sizes)[document, None] * self.weights * (pooled > 0)
        filters = np.zeros_like(self.filters)
        for offset in range(WIDTH):
            seen = np.take_along_axis(together, places + offset, axis=1)
            np.add.at(filters[offset], (seen, np.arange(FILTERS)), inner)
        return filters, features.T @ error, np.array([error.sum()])


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def training_passages(text: Column) -> Column:
    """What the network learns from a text: all of it, or evenly spread passages if it is long."""
    spare = F.length(text) - PASSAGE_CHARACTERS
    passages = [F.substring(text, F.floor(spare * at / (PASSAGES - 1)).cast("int") + 1,
                            F.lit(PASSAGE_CHARACTERS)) for at in range(PASSAGES)]
    return F.when(F.length(text) <= PASSAGES * PASSAGE_CHARACTERS, text).otherwise(
        F.concat(*passages))


def train_quality_model(labelled: DataFrame, text: str = "text",
                        label: str = "quality") -> ByteNetwork:
    """Fit the network to a bounded sample of the rows with a text and a 0/1 label.

    Without any such row every text gets an even chance.
    """
    usable = labelled.select(
        training_passages(F.col(text)).alias("text"), F.col(label).alias("label"),
        F.xxhash64(*labelled.columns).alias("row_hash")).dropna()
    rows = usable.orderBy("row_hash", "text", "label").limit(TRAINING_ROWS).toPandas()
    network = ByteNetwork()
    if rows.empty:
        network.weights[:] = 0
        return network
    return network.fit(rows["text"].tolist(), rows["label"].to_numpy(np.float64))


def quality_score(text: Column, model: ByteNetwork, spark) -> Column:
    """Probability of label 1 for a text column; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.probability(content) for content in texts], dtype="float64")

    return score.asNondeterministic()(text)
