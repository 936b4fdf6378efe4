"""Toxicity scores from a bidirectional recurrent network with attention pooling.

Each word enters as the sum of a word vector and the vectors of its byte 4-grams, both hashed into
fixed tables. The network reads overlapping windows of words, pools each window by attention and
scores it; a document is as toxic as its worst window. Only whole documents are labelled, so training
spreads each label over the windows in proportion to how toxic they look already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.recurrent import Adam, Parameters, backward, forward, layer, sigmoid
from martlens.llm.samples import balanced_sample, fold
from martlens.llm.text import WORD_BYTES, byte_texts, documents, slices

WINDOW_WORDS = 32
STRIDE = 16
WORD_BUCKETS = 1 << 14
GRAM_BUCKETS = 1 << 13
EMBEDDING = 8
HIDDEN = 8
SAMPLE_PER_LABEL = 1500
LONGEST_SAMPLE = 6000

_FACTORS = np.random.default_rng(4).integers(1, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)


def _hashed(values: np.ndarray, buckets: int) -> np.ndarray:
    values = values.astype(np.uint32)
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return ((values ^ (values >> np.uint32(13))) % np.uint32(buckets)).astype(np.int32)


def word_inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, hashed 4-grams, where each word's 4-grams start, and each text's number of words.

    A 4-gram starts at every byte of a word and takes in the byte before; it does not reach beyond the
    word's end.
    """
    clean = [t.translate(WORD_BYTES) for t in texts]
    data = np.frombuffer(b" " + b" ".join(clean) + b"   ", np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    at = np.flatnonzero(inside)
    firsts = np.searchsorted(at, starts)
    owner = np.repeat(starts, np.diff(np.append(firsts, len(at))))
    a, b, c, d = (data[at + i].astype(np.uint32) for i in (-1, 0, 1, 2))
    d[c == 32] = 32
    grams = _hashed(a * _FACTORS[0] + b * _FACTORS[1] + c * _FACTORS[2] + d * _FACTORS[3], GRAM_BUCKETS)
    place = np.minimum(at - owner, 63)
    words = np.add.reduceat(b * _FACTORS[place], firsts) if len(firsts) else np.empty(0, np.uint32)
    limits = np.cumsum([1] + [len(t) + 1 for t in clean])
    counts = np.diff(np.searchsorted(starts, limits))
    return _hashed(words, WORD_BUCKETS), grams, firsts, counts


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of so many words: places (step, window), mask, and each window's text."""
    n = np.maximum(0, -(-(counts - WINDOW_WORDS) // STRIDE)) + 1
    owner = np.repeat(np.arange(len(counts)), n)
    ends = np.cumsum(counts)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE + (ends - counts)[owner]
    places = first + np.arange(WINDOW_WORDS)[:, None]
    mask = places < ends[owner]
    return np.where(mask, places, 0), mask[:, None].astype(np.float32), owner


def _embedded(model: Parameters, words: np.ndarray, grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros((1, EMBEDDING), np.float32)
    return model["words"][words] + np.add.reduceat(model["grams"][grams], firsts)


def _pooled(model: Parameters, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and the score of each window (as log odds)."""
    focus = np.matmul(model["focus"], states) - 1e4 * (1 - mask)
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = (focus * states).sum(0)
    return focus, pooled, (model["out"] @ pooled + model["bias"])[0]


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, seed: int = 3) -> Parameters:
    """Fit the network to labels (0 or 1) of whole texts."""
    rng = np.random.default_rng(seed)
    model = {
        "words": np.zeros((WORD_BUCKETS, EMBEDDING), np.float32),
        "grams": rng.normal(0, 0.1, (GRAM_BUCKETS, EMBEDDING)).astype(np.float32),
        "focus": np.zeros((1, 2 * HIDDEN), np.float32),
        "out": rng.normal(0, 0.3, (1, 2 * HIDDEN)).astype(np.float32),
        "bias": np.full((1, 1), -1, np.float32),
        **layer(EMBEDDING, HIDDEN, rng),
    }
    adam = Adam(model, 0.01)
    batch = max(4, min(32, len(texts) // 8))
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            words, grams, firsts, counts = word_inputs([texts[i] for i in chosen])
            if not len(words):
                continue
            places, mask, owner = windows(counts)
            vectors = _embedded(model, words, grams, firsts)
            x = np.ascontiguousarray(vectors[places].transpose(0, 2, 1)) * mask
            tape: list = []
            states = forward(model, x, mask, tape)
            focus, pooled, odds = _pooled(model, states, mask)
            top = np.full(len(chosen), -np.inf)
            np.maximum.at(top, owner, odds)
            share = np.exp(odds - top[owner])
            share /= np.bincount(owner, share)[owner]
            total = np.bincount(owner, share * odds)
            error = ((sigmoid(total) - labels[chosen])[owner] * share / len(chosen)).astype(np.float32)[None]
            d_pooled = model["out"].T @ error
            d_focus = focus * ((states * d_pooled).sum(1, keepdims=True) - (pooled * d_pooled).sum(0))
            grads, d_x = backward(model, x, mask, tape, focus * d_pooled + model["focus"].T @ d_focus)
            grads |= {"out": error @ pooled.T, "bias": error.sum(keepdims=True), "focus": np.matmul(d_focus, states.transpose(0, 2, 1)).sum(0)}
            d_x = (d_x * mask).transpose(1, 0, 2).reshape(EMBEDDING, -1)
            d_words = np.stack([np.bincount(places.ravel(), row, len(words)) for row in d_x])
            d_grams = np.repeat(d_words, np.diff(np.append(firsts, len(grams))), axis=1)
            grads["words"] = np.stack([np.bincount(words, row, WORD_BUCKETS) for row in d_words], 1).astype(np.float32)
            grads["grams"] = np.stack([np.bincount(grams, row, GRAM_BUCKETS) for row in d_grams], 1).astype(np.float32)
            adam.step(grads)
    return model


def scores(model: Parameters, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text, from its worst window; all windows are read."""
    found = np.full(len(texts), -np.inf)
    for first, end in slices(texts, 1 << 19):
        words, grams, firsts, counts = word_inputs(texts[first:end])
        vectors = _embedded(model, words, grams, firsts)
        places, mask, owner = windows(counts)
        for at in range(0, len(owner), 4096):
            own = mask[:, :, at : at + 4096]
            x = np.ascontiguousarray(vectors[places[:, at : at + 4096]].transpose(0, 2, 1)) * own
            np.maximum.at(found, first + owner[at : at + 4096], _pooled(model, forward(model, x, own), own)[2])
    return sigmoid(found)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Parameters | None:
    """Train on about `SAMPLE_PER_LABEL` labelled texts of each label, of up to `LONGEST_SAMPLE` characters.

    None if no text has a label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= LONGEST_SAMPLE)
    sample = balanced_sample(known.groupBy("id").agg(F.max("label").alias("label")), "id", "label", SAMPLE_PER_LABEL)
    taken = texts.join(F.broadcast(sample), "id").orderBy(F.xxhash64("id"), "text").select("text", "label").collect()
    if not taken:
        return None
    return train([r.text.encode() for r in taken], np.array([r.label for r in taken], np.float64))


def toxicity(text: Column, model: Parameters | None, spark: SparkSession) -> Column:
    """Column function: probability that the text is toxic. Null and empty texts are one window without words."""
    shared = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = byte_texts(batch)
            yield pa.array(scores(shared.value, texts) if shared.value else np.zeros(len(texts)), pa.float64())

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "double").asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the rows is held out of training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text").cast("binary"), model, spark).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
