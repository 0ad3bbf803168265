"""Text quality by a small convolutional network over bytes.

Learned filters slide over the whole text. In each chunk of it every filter keeps its strongest response; neighbouring
chunks overlap by a filter's width, so no place is missed. The mean and the maximum of these over all
chunks give one probability. Besides the bytes, filters see where text repeats what stood a few bytes before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.labelled import fit_logistic, held_out, labelled_sample, probability
from sparkrec.llm.tables import map_texts, read, text_column

#: At most so many labelled documents are learnt from. The driver sees a stretch of so many characters of each.
SAMPLE, STRETCH = 4_000, 50_000
FILTERS, WIDTH, CHUNK = 16, 5, 256
#: Bytes that must repeat, and how far back at most.
REPEATED, BACK = 8, 32
#: Bytes of a text in memory at once.
BLOCK = CHUNK * 256
STEPS, BATCH, RATE = 1_200, 64, 0.05
THRESHOLD = 0.3


@dataclass
class QualityModel:
    table: np.ndarray  # response of each filter to a byte at each of its positions
    repeat: np.ndarray  # and to repeated text
    weights: np.ndarray

    def features(self, text: str) -> np.ndarray:
        data, total, most, chunks = text.encode(), 0.0, np.zeros(FILTERS, np.float32), 0
        for at in range(0, max(1, len(data) - WIDTH + 1), BLOCK):
            before = min(at, BACK + REPEATED)
            seen = to_array(data[at - before:at + BLOCK + WIDTH - 1])
            responses = self.responses(seen[before:][None], repeats(seen)[before:][None])[0][:min(BLOCK, max(1, len(data) - at))]
            pooled = np.maximum(np.maximum.reduceat(responses, np.arange(0, len(responses), CHUNK)), 0)
            total, most, chunks = total + pooled.sum(axis=0), np.maximum(most, pooled.max(axis=0)), chunks + len(pooled)
        return np.concatenate([total / chunks, most])

    def responses(self, data: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Of all filters at all places of rows of bytes."""
        places = data.shape[1] - WIDTH + 1
        out = repeated[:, :places, None] * self.repeat
        for k in range(WIDTH):
            out += self.table[k].take(data[:, k:k + places], axis=0)
        return out

    def probability(self, text: str) -> float:
        return probability(self.features(text) @ self.weights[:-1] + self.weights[-1])


def to_array(data: bytes) -> np.ndarray:
    """The bytes, with zeros up to a filter's width."""
    return np.frombuffer(data.ljust(WIDTH, b"\0"), np.uint8)


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the next ``REPEATED`` bytes are the same as a few bytes before, else 0."""
    out = np.zeros(len(data), np.float32)
    if len(data) > REPEATED:
        runs = np.lib.stride_tricks.sliding_window_view(data, REPEATED).copy().view(np.uint64).ravel()
        found = np.zeros(len(runs), bool)
        for back in range(1, min(BACK, len(runs) - 1) + 1):
            found[back:] |= runs[back:] == runs[:-back]
        out[:len(runs)] = found
    return out


def fit_filters(texts: list[str], labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Learn the filters on random chunks by gradient descent. How they combine is left open."""
    draw = np.random.default_rng(seed)
    model = QualityModel(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                         draw.normal(0, 0.1, FILTERS).astype(np.float32), np.zeros(2 * FILTERS + 1))
    if not texts:
        return model
    weights, constant = draw.normal(0, 0.5, FILTERS).astype(np.float32), 0.0
    arrays = [to_array(t.encode()) for t in texts]
    marks = [repeats(a) for a in arrays]
    classes = [np.flatnonzero(labels == c) for c in np.unique(labels)]
    speed = [np.full(x.shape, 1e-3, np.float32) for x in (model.table, model.repeat, weights)]

    def learn(values, gradient, squares):
        squares += gradient ** 2
        values -= RATE * gradient / np.sqrt(squares)

    for _ in range(STEPS):
        rows = np.concatenate([draw.choice(own, BATCH // len(classes)) for own in classes])
        length = CHUNK + WIDTH - 1
        data, repeated = np.zeros((len(rows), length), np.uint8), np.zeros((len(rows), length), np.float32)
        for i, row in enumerate(rows):
            at = draw.integers(0, max(1, len(arrays[row]) - length + 1))
            part = arrays[row][at:at + length]
            data[i, :len(part)], repeated[i, :len(part)] = part, marks[row][at:at + length]
        responses = model.responses(data, repeated)
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ weights + constant, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
        back = error[:, None] * weights * (pooled > 0)
        gradient = np.zeros_like(model.table)
        for k in range(WIDTH):
            np.add.at(gradient[k], (np.take_along_axis(data, best + k, axis=1), np.arange(FILTERS)), back)
        learn(weights, pooled.T @ error, speed[2])
        constant -= RATE * float(error.sum())
        learn(model.table, gradient, speed[0])
        learn(model.repeat, (back * np.take_along_axis(repeated, best, axis=1)).sum(axis=0), speed[1])
    return model


def score_quality(df: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of good quality, of every whole text; null counts as empty."""
    return map_texts(df, lambda: lambda texts: [(model.probability(text),) for text in texts], "score double", id_col, text_col)


def quality_column(model: QualityModel, text_col: str = "text") -> Column:
    """The same probability as a column, to filter a table by."""
    return text_column(lambda: lambda texts: map(model.probability, texts), text_col)


def quality_model(spark: SparkSession, folder: str, held: Column | None = None) -> QualityModel:
    """Learn the filters on the driver, from a bounded stretch of each sampled text, and weigh them by whole texts."""
    sample = labelled_sample(spark, folder, "quality", held_out(5, 0) if held is None else held, SAMPLE)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - STRETCH + 1, F.lit(1))) + 1
    stretch = F.substr("text", start.cast("int"), F.lit(STRETCH)).alias("stretch")
    rows = sample.select("doc_id", "label", stretch).orderBy("doc_id", "stretch").collect()
    model = fit_filters([row.stretch for row in rows], np.array([row.label for row in rows]))
    if rows:
        whole = map_texts(sample.select(F.struct("doc_id", "label").alias("row"), "text"),
                          lambda: lambda texts: [(model.features(text).tolist(),) for text in texts], "features array<double>", "row")
        known = whole.select("row.*", "features").orderBy("doc_id", "features").collect()
        model.weights = fit_logistic(np.array([row.features for row in known]), np.array([row.label for row in known]), ridge=1.0)
    return model


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a network learnt from labelled ones that aren't held out."""
    scored = score_quality(read(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
