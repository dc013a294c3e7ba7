"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features, those of its
neighbours and the labels around it. Forward and backward sums give each line
the probability of being good; weighted by length, these make the document's
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled documents the model is fitted on, chosen by hash.
TRAINING_DOCUMENTS = 4000
ROUNDS = 250
RATE = 0.05
PENALTY = 1e-4
SYMBOLS = "#*$%&|<>"


def _line_features(line: str, before: str) -> list[float]:
    words = line.split()
    n, size = max(1, len(words)), max(1, len(line))
    symbols = sum(map(line.count, SYMBOLS))
    return [
        np.log1p(len(line)), np.log1p(len(words)), min(len(line) / n, 30) / 10,
        symbols / size, min(1.0, 4 * symbols / n), line.count("!") / size,
        line.count("|") / n, sum(map(str.isupper, words)) / n,
        len(set(words)) / n, len(set(zip(words, words[1:]))) / max(1, n - 1),
        sum(map(str.isdigit, line[:1] + line[-1:])) / 2, float(line[-1:] in ".?!…\"'”»"),
        float(line == before), float(len(words) < 5),
    ]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines of a text that hold a word.

    The features of the previous and the next line and of the document's edges
    are appended. A text without words is one empty line.
    """
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    own = np.array([_line_features(line, before) for line, before in zip(lines, ["", *lines])])
    edge = np.zeros((1, own.shape[1]))
    place = np.zeros((len(lines), 3))
    place[0, 0] = place[-1, 1] = 1
    place[:, 2] = np.log1p(sum(map(len, lines))) / 5
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), place])
    return around, np.array([max(1, len(line)) for line in lines], float)


@dataclass
class LineModel:
    """Weights of the chain: features are standardised, label 1 is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scaled = np.hstack([(features - self.mean) / self.scale, np.ones((len(features), 1))])
        return scaled @ self.weights


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of line t of each document, longest document first, and how many have a line t."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    return starts, np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")


def marginals(scores: np.ndarray, moves: np.ndarray,
              lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every line and the expected label changes of all documents.

    ``scores`` holds the lines of all documents one after another; every step
    advances all documents that are long enough.
    """
    starts, alive = _chains(lengths)
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(alive)):
        at = starts[:alive[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + moves[0], forward[at - 1, 1:] + moves[1])
    pairs = np.zeros((2, 2))
    last = forward[(np.cumsum(lengths) - 1)]
    total = np.repeat(np.logaddexp(last[:, 0], last[:, 1]), lengths)
    for t in range(len(alive) - 1, 0, -1):
        at = starts[:alive[t]] + t
        ahead = scores[at] + backward[at]
        backward[at - 1] = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
        joint = forward[at - 1][:, :, None] + moves + ahead[:, None, :]
        pairs += np.exp(joint - total[at][:, None, None]).sum(axis=0)
    return np.exp(forward + backward - total[:, None]), pairs


def fit_line_model(features: np.ndarray, lengths: np.ndarray, good: np.ndarray) -> LineModel:
    """Maximise the likelihood of the documents' labels, given to each of their lines.

    Long documents do not outweigh short ones: every document counts once.
    """
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    label = np.repeat(good.astype(int), lengths)
    share = np.repeat(1 / lengths, lengths)[:, None]
    truth = np.eye(2)[label]
    stays = np.array([[(lengths[good == 0] - 1).sum(), 0], [0, (lengths[good == 1] - 1).sum()]])
    weights, moves = np.zeros((inputs.shape[1], 2)), np.zeros((2, 2))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, ROUNDS + 1):
        chance, pairs = marginals(inputs @ weights, moves, lengths)
        slopes = (inputs.T @ (share * (truth - chance)) / len(lengths) - PENALTY * weights,
                  (stays - pairs) / max(1, len(label)) - PENALTY * moves)
        for n, (value, slope) in enumerate(zip((weights, moves), slopes)):
            state[2 * n] = 0.9 * state[2 * n] + 0.1 * slope
            state[2 * n + 1] = 0.99 * state[2 * n + 1] + 0.01 * slope ** 2
            value += RATE * (state[2 * n] / (1 - 0.9 ** step)
                             / (np.sqrt(state[2 * n + 1] / (1 - 0.99 ** step)) + 1e-8))
    return LineModel(mean, scale, weights, moves)


def score_texts(model: LineModel, texts: list[str | None]) -> np.ndarray:
    """Length-weighted share of good lines of each text."""
    if not texts:
        return np.zeros(0)
    features, sizes = zip(*map(document_features, texts))
    lengths = np.array([len(s) for s in sizes])
    chance, _ = marginals(model.emissions(np.vstack(features)), model.moves, lengths)
    starts = np.cumsum(lengths) - lengths
    size = np.concatenate(sizes)
    score = np.add.reduceat(chance[:, 1] * size, starts) / np.add.reduceat(size, starts)
    return np.clip(score, 0, 1)


def train_on(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "quality", most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``most`` labelled documents.

    Rows without a key or label are left out. Features are made by the tasks;
    only they come to the driver. Without labelled documents every text scores a
    half; where all have one label, texts like them score towards it.
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(key).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64(key), key).limit(most))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [document_features(t)[0] for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "lines": [len(f) for f in found],
                                "features": [f.astype("<f4").tobytes() for f in found]})

    rows = (documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
            .select("text", F.col("label").cast("int").alias("label"))
            .mapInPandas(describe, "label int, lines int, features binary").toPandas())
    if rows.empty:
        size = document_features("")[0].shape[1]
        return LineModel(np.zeros(size), np.ones(size), np.zeros((size + 1, 2)), np.zeros((2, 2)))
    flat = np.frombuffer(b"".join(rows["features"]), "<f4").astype(float)
    lengths = rows["lines"].to_numpy()
    return fit_line_model(flat.reshape(lengths.sum(), -1), lengths, rows["label"].to_numpy())


def score_documents(documents: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 (bad) to 1 (good), to every document; all rows stay.

    A null or empty text is scored as one empty line.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [score_texts(model, texts.iloc[at:at + 500].tolist())
                 for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return documents.withColumn("score", score(F.col(text)))
