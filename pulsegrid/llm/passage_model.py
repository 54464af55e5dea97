"""Scores the quality of documents from their passages, by attention-based multiple-instance learning.

Labels belong to documents, but what makes one bad may stand in a single
passage. Every passage is encoded; a gated attention network, learned from the
document labels alone, weighs the passages; the weighted mean gives the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.rows import each_batch, id_and_text

PASSAGE_BYTES = 1500

# Classes of bytes whose neighbourhoods describe a passage: groups, then single characters.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", ";:", "!", "?",
           "\"'`", "()[]{}", "/\\", "-_=+~^", "#", "*", "$", "%", "&", "|", "<>", "@"]
_CLASS = np.full(256, len(_GROUPS), np.int64)
for _number, _group in enumerate(_GROUPS):
    _CLASS[list(_group.encode())] = _number
_CLASSES = len(_GROUPS) + 1
N_FEATURES = _CLASSES * _CLASSES + 3


def encode_passages(text: str) -> np.ndarray:
    """A row of features per passage of :data:`PASSAGE_BYTES`; the last takes what is left, an empty text has one.

    They are the square roots of the shares of neighbouring byte classes; how far the passage, and the
    whole text with it, can be compressed, which repetition shows in; and the length of the passage.
    """
    data = text.encode()
    n = max(1, round(len(data) / PASSAGE_BYTES))
    size = -(-len(data) // n) or 1
    kinds = _CLASS[np.frombuffer(data, np.uint8)]
    pairs = kinds[:-1] * _CLASSES + kinds[1:] + np.arange(max(0, len(data) - 1)) // size * _CLASSES**2
    shares = np.bincount(pairs, minlength=n * _CLASSES**2)[:n * _CLASSES**2].reshape(n, -1).astype(np.float32)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    packer, written, more = zlib.compressobj(1), 0, []
    for start in range(0, n * size, size):
        part = data[start:start + size]
        length = len(packer.compress(part) + packer.flush(zlib.Z_SYNC_FLUSH))
        written += length
        more.append((length / (len(part) + 20), written / (min(start + size, len(data)) + 20), len(part) / PASSAGE_BYTES))
    return np.hstack([np.sqrt(shares), np.array(more, np.float32)])


@dataclass(frozen=True)
class Training:
    """How the model is fitted.

    It sees at most ``max_documents`` labelled documents, chosen by a hash of their ids, and no more of these than
    have ``max_bytes`` of text together. The driver holds their features, about 1.35 bytes per byte of text.
    """

    max_documents: int = 6000
    max_bytes: int = 64 << 20
    hidden: int = 24
    attention: int = 12
    epochs: int = 30
    batch: int = 64
    rate: float = 0.01
    decay: float = 1e-4
    seed: int = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Gated attention over encoded passages.

    With h = tanh(x E), a passage's weight is the softmax, over its document, of
    (tanh(h V) * sigmoid(h U)) w, and the document's score is sigmoid(sum(weight h) c).
    """

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray, how: Training):
        rng = np.random.default_rng(how.seed)
        x = np.concatenate(bags)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        shape = {"E": (N_FEATURES + 1, how.hidden), "V": (how.hidden, how.attention), "U": (how.hidden, how.attention),
                 "w": (how.attention, 1), "c": (how.hidden + 1, 1)}
        self.p = {k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shape.items()}
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for _ in range(how.epochs):
            order = rng.permutation(len(bags))
            for start in range(0, len(order), how.batch):
                chosen, step = order[start:start + how.batch], step + 1
                for k, g in self._gradients([bags[i] for i in chosen], labels[chosen]).items():
                    g = g + how.decay * self.p[k]
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.p[k] -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _forward(self, bags: list[np.ndarray]) -> tuple:
        sizes = np.array([len(b) for b in bags])
        first = np.cumsum(sizes) - sizes
        x = (np.concatenate(bags) - self.mean) / self.scale
        x = np.hstack([np.clip(x, -8, 8), np.ones((len(x), 1), np.float32)])
        h = np.tanh(x @ self.p["E"])
        t, s = np.tanh(h @ self.p["V"]), _sigmoid(h @ self.p["U"])
        raw = ((t * s) @ self.p["w"])[:, 0]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first), sizes)
        z = np.hstack([np.add.reduceat(weight[:, None] * h, first), np.ones((len(bags), 1), np.float32)])
        return sizes, first, x, h, t, s, weight, z, _sigmoid(z @ self.p["c"])[:, 0]

    def _gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        sizes, first, x, h, t, s, weight, z, score = self._forward(bags)
        d_out = ((score - labels) / len(bags))[:, None]
        d_z = np.repeat(d_out @ self.p["c"][:-1].T, sizes, axis=0)
        d_weight = (d_z * h).sum(axis=1)
        d_raw = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, first), sizes))
        d_gate = d_raw[:, None] @ self.p["w"].T
        d_v, d_u = d_gate * s * (1 - t * t), d_gate * t * s * (1 - s)
        d_h = (weight[:, None] * d_z + d_v @ self.p["V"].T + d_u @ self.p["U"].T) * (1 - h * h)
        return {"E": x.T @ d_h, "V": h.T @ d_v, "U": h.T @ d_u, "w": (t * s).T @ d_raw[:, None], "c": z.T @ d_out}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(bags)[-1]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    how: Training | None = None,
) -> PassageModel:
    """Learn from labelled documents; ``labels`` has the id and a label of 0 or 1. Null labels are left out.

    Passages are encoded by Spark; the driver gets those of the bounded sample. Without any label,
    every document scores a half.
    """
    how = how or Training()
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .where("label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(how.max_documents)
    )
    texts = id_and_text(docs, id_column, text_column)
    together = F.sum(F.octet_length("text") + 1).over(Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0))
    sizes = texts.join(F.broadcast(chosen), "id").select("id", "label", together.alias("together"))  # at most max_documents rows
    chosen = sizes.where(F.col("together") <= how.max_bytes).select("id", "label").distinct()
    texts = texts.join(F.broadcast(chosen), "id")
    encoded = each_batch(texts, "features binary", lambda texts: ((encode_passages(t).tobytes(),) for t in texts), kept=("id", "label"))
    rows = encoded.orderBy("id").collect()
    if not rows:
        return PassageModel([np.zeros((1, N_FEATURES), np.float32)], np.array([0.5]), how)
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    return PassageModel(bags, np.array([r.label for r in rows], np.float32), how)


def score_quality(
    docs: DataFrame, model: PassageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text from 0 to 1: one row per input row, its columns as ``row`` and its ``score``.

    Null and empty texts are one empty passage. One pass, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: list[str]) -> Iterator[tuple[float]]:
        for start in range(0, len(texts), 256):
            yield from ((float(s),) for s in shared.value.scores([encode_passages(t) for t in texts[start:start + 256]]))

    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return each_batch(id_and_text(docs, id_column, text_column, whole), "score double", rows, kept=("row",))
