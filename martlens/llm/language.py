"""Language identification by a bidirectional recurrent network over bytes.

The network reads a text in segments, four bytes a step, and gives every step a probability for each
language; a document's probabilities are the mean over all its steps. It is trained in numpy on a
bounded sample of labelled rows and then sent to the tasks, which read whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.recurrent import Adam, Parameters, backward, forward, layer
from martlens.llm.samples import balanced_sample, fold
from martlens.llm.text import LOWER_ASCII, byte_texts, documents, slices, unused_name

STEP_BYTES = 4
STEPS = 64
SEGMENT = STEP_BYTES * STEPS
EMBEDDING = 4
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 600
SAMPLE_BYTES = 2048
UNKNOWN = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (step, byte of the step, segment) of all texts, padded with 0, and each segment's text."""
    counts = [max(1, -(-len(t) // SEGMENT)) for t in texts]
    whole = b"".join(t.translate(LOWER_ASCII).ljust(n * SEGMENT, b"\0") for t, n in zip(texts, counts, strict=True))
    data = np.frombuffer(whole, np.uint8).reshape(-1, STEPS, STEP_BYTES)
    return np.ascontiguousarray(data.transpose(1, 2, 0)), np.repeat(np.arange(len(texts)), counts)


def _inputs(model: Parameters, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps, _, n = data.shape
    embedded = np.take(model["bytes"], data, axis=1)  # (feature, step, byte, segment)
    x = embedded.transpose(1, 0, 2, 3).reshape(steps, EMBEDDING * STEP_BYTES, n)
    return x, (data[:, :1] > 0).astype(np.float32)


def _probabilities(model: Parameters, states: np.ndarray) -> np.ndarray:
    scores = np.matmul(model["out"], states) + model["bias"]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def train(texts: list[bytes], labels: np.ndarray, n_labels: int, epochs: int = 10, seed: int = 5) -> Parameters:
    """Fit the network to predict each text's label at every step."""
    rng = np.random.default_rng(seed)
    model = {
        "bytes": rng.normal(0, 0.5, (EMBEDDING, 256)).astype(np.float32),
        "out": rng.normal(0, 0.1, (n_labels, 2 * HIDDEN)).astype(np.float32),
        "bias": np.zeros((n_labels, 1), np.float32),
        **layer(EMBEDDING * STEP_BYTES, HIDDEN, rng),
    }
    data, owner = segments(texts)
    wanted = np.eye(n_labels, dtype=np.float32)[:, labels[owner]]
    adam = Adam(model, 0.02)
    batch = max(16, min(256, data.shape[2] // 8))
    for epoch in range(epochs):
        adam.rate = 0.02 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(data.shape[2])
        for at in range(0, len(order), batch):
            part = data[:, :, order[at : at + batch]]
            x, mask = _inputs(model, part)
            tape: list = []
            states = forward(model, x, mask, tape)
            error = (_probabilities(model, states) - wanted[:, order[at : at + batch]]) * mask / max(1.0, mask.sum())
            grads, d_x = backward(model, x, mask, tape, np.matmul(model["out"].T, error))
            grads["out"] = np.matmul(error, states.transpose(0, 2, 1)).sum(0)
            grads["bias"] = error.sum((0, 2))[:, None]
            d_bytes = d_x.reshape(STEPS, EMBEDDING, STEP_BYTES, -1).transpose(1, 0, 2, 3).reshape(EMBEDDING, -1)
            grads["bytes"] = np.stack([np.bincount(part.ravel(), row, 256) for row in d_bytes]).astype(np.float32)
            adam.step(grads)
    return model


def probabilities(model: Parameters, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each label over all steps of each text."""
    totals = np.zeros((len(texts), len(model["bias"])), np.float64)
    for first, end in slices(texts, 1 << 19):
        data, owner = segments(texts[first:end])
        for at in range(0, data.shape[2], 2048):
            part = np.ascontiguousarray(data[:, :, at : at + 2048])
            x, mask = _inputs(model, part)
            found = (_probabilities(model, forward(model, x, mask)) * mask).sum(0)
            np.add.at(totals, first + owner[at : at + 2048], found.T)
    return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def fit(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], Parameters | None]:
    """Train on about `SAMPLE_PER_LANGUAGE` rows of each language, with a stretch of at most `SAMPLE_BYTES` characters each.

    Returns the languages and the network; no languages and None without labelled text.
    """
    slim = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = balanced_sample(slim.where("text is not null"), "id", "lang", SAMPLE_PER_LANGUAGE, spare="text")
    room = F.greatest(F.length("text") - SAMPLE_BYTES, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("id"), room).cast("int") + 1
    taken = sample.select("lang", F.substring("text", start, F.lit(SAMPLE_BYTES)).alias("text"), F.xxhash64("id").alias("o")).orderBy("o", "text").collect()
    names = sorted({r.lang for r in taken})
    if not names:
        return [], None
    labels = np.array([names.index(r.lang) for r in taken])
    return names, train([r.text.encode() for r in taken], labels, len(names))


def detect(text: Column, names: list[str], model: Parameters | None, spark: SparkSession) -> Column:
    """Column function: `lang_pred` and its `score` (mean probability).

    Null texts and texts without a letter are `und` with score 0, as is every text without a model.
    """
    shared = spark.sparkContext.broadcast((names, model))

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels, network = shared.value
        for batch in batches:
            texts = byte_texts(batch)
            known = np.array([network is not None and has_letter(t) for t in texts], bool)
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                found = probabilities(network, [t for t, k in zip(texts, known, strict=True) if k])
                langs[known] = np.array(labels, object)[found.argmax(1)]
                scores[known] = np.clip(found.max(1), 0, 1)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "lang_pred string, score double").asNondeterministic()(text)


def with_language(docs: DataFrame, name: str = "language", text_col: str = "text", id_col: str = "doc_id", lang_col: str = "lang") -> DataFrame:
    """The table with a struct column `name` (lang_pred, score), learned from its own labelled rows."""
    names, model = fit(docs, id_col, text_col, lang_col)
    return docs.withColumn(name, detect(F.col(text_col).cast("binary"), names, model, docs.sparkSession))


def in_a_language(
    docs: DataFrame, languages: Collection[str] | None = None, lowest_score: float = 0.0, text_col: str = "text"
) -> DataFrame:
    """The rows whose text is in one of `languages` (any if None), with all their columns.

    Null texts and texts without a letter go, and so do texts whose language scores below `lowest_score`.
    Without labelled rows no language can be told from another, and every text with a letter stays.
    """
    names, model = fit(docs, text_col=text_col)
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    name = unused_name(docs)
    found = docs.withColumn(name, detect(F.col(text_col).cast("binary"), names, model, docs.sparkSession))
    wanted = (F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= lowest_score)
    if languages is not None:
        wanted &= F.col(f"{name}.lang_pred").isin(*languages)
    return found.where(wanted).drop(name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A quarter of the rows is held out of training."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    names, model = fit(docs.where(~held_out))
    found = detect(F.col("text").cast("binary"), names, model, spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("r")).select("doc_id", "held_out", "r.*")
