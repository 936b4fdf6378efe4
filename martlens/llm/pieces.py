"""SentencePiece encoding and decoding by a unigram Viterbi search over a double-array trie.

A text becomes the sequence of pieces with the highest sum of log scores. Pieces are found with a trie
over bytes, kept as two flat arrays that every task receives. A character without a piece falls back
to one piece per byte. A space belongs to the piece after it, and one space is set before the text,
so that decoding gives back the exact text. Distinct words of a task are searched once, all together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.text import byte_texts, documents, slices

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_BYTES = 64 << 20  # of words and their pieces, with about 200 bytes for each

_WORD = re.compile(rb" *[^ ]+| +")


@dataclass
class DoubleArray:
    """A trie: state s reads byte c to s' = base[s] + c + 1 if check[s'] == s. value[s] is a key's number or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def double_array(keys: dict[bytes, int]) -> DoubleArray:
    """Build the trie of distinct, non-empty keys."""
    ordered = sorted(keys)
    room = 4 * sum(map(len, ordered)) + 1024
    base, check, value = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
    used = bytearray(room)
    used[0] = 1
    lowest = 1
    todo = [(0, 0, len(ordered), 0)]  # state, its keys' first and end, bytes read
    while todo:
        state, first, end, depth = todo.pop()
        if first < end and len(ordered[first]) == depth:
            value[state] = keys[ordered[first]]
            first += 1
        children: list[list[int]] = []
        for i in range(first, end):
            code = ordered[i][depth]
            if not children or children[-1][0] != code:
                children.append([code, i, i])
            children[-1][2] = i + 1
        if not children:
            continue
        slot, tries = lowest, 0
        while True:
            slot = used.index(0, slot)
            offset = slot - children[0][0] - 1
            if offset >= 0 and all(not used[offset + code + 1] for code, _, _ in children):
                break
            slot, tries = slot + 1, tries + 1
        if tries > 200:
            lowest = slot  # the room before is nearly full
        base[state] = offset
        for code, a, b in children:
            used[offset + code + 1] = 1
            check[offset + code + 1] = state
            todo.append((offset + code + 1, a, b, depth + 1))
    top = len(used.rstrip(b"\0")) + 257
    return DoubleArray(base[:top], check[:top], value[:top])


@dataclass
class Pieces:
    """A piece vocabulary: the trie of its texts, log scores by id, bytes by id, and ids of the byte pieces."""

    trie: DoubleArray
    scores: np.ndarray
    contents: list[bytes]
    byte_ids: np.ndarray
    words_apart: bool


def vocabulary(pieces: list[tuple[int, str, float]], byte_ids: list[int]) -> Pieces:
    """From (id, piece, log score) and the ids of the 256 byte pieces. The marker stands for a space."""
    contents = [b""] * (1 + max([*byte_ids, *(i for i, _, _ in pieces)]))
    scores = np.zeros(len(contents))
    keys = {}
    for i, piece, score in pieces:
        contents[i], scores[i] = piece.replace(MARKER, " ").encode(), score
        keys[contents[i]] = i
    for byte, i in enumerate(byte_ids):
        contents[i] = bytes([byte])
    apart = not any(b" " in key.lstrip(b" ") for key in keys)
    return Pieces(double_array(keys), scores, contents, np.array(byte_ids, np.int32), apart)


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model file; the default lies in the folder TOKENIZER_DIR.

    A model made by merging pairs scores its pieces by rank only: 0, -1, -2 and so on. Such ranks are
    turned into the log frequencies that Zipf's law gives them. Other scores are used as they are.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log(1 - scores) - np.log((1 / (1 - scores)).sum())
    return vocabulary([(i, model.id_to_piece(i), s) for i, s in zip(plain, scores.tolist(), strict=True)], byte_ids)


def _steps(vocab: Pieces, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pieces that stand somewhere in the words, and fallbacks: (start, end, id or -1, score)."""
    trie, n = vocab.trie, len(data)
    stop = np.repeat(limits[1:], np.diff(limits))
    lead = data >= 0xC0
    width = np.minimum(1 + lead + (data >= 0xE0) + (data >= 0xF0), stop - np.arange(n))
    single = np.zeros(n, bool)
    at, state, depth = np.arange(n), np.zeros(n, np.int32), 0
    found = []
    while len(at):
        after = trie.base[state] + data[at + depth] + 1
        ok = trie.check[after] == state
        at, state = at[ok], after[ok]
        depth += 1
        piece = trie.value[state]
        whole = piece >= 0
        start, piece = at[whole], piece[whole]
        found.append((start, start + depth, piece, vocab.scores[piece]))
        single[start[width[start] == depth]] = True
        going = at + depth < stop[at]
        at, state = at[going], state[going]
    missing = np.flatnonzero(~single & ((data & 0xC0) != 0x80))
    lowest = float(vocab.scores.min()) - UNKNOWN_PENALTY
    found.append((missing, missing + width[missing], np.full(len(missing), -1), np.full(len(missing), lowest)))
    stray = np.flatnonzero(~single & ((data & 0xC0) == 0x80))  # reached only in broken UTF-8
    found.append((stray, stray + 1, np.full(len(stray), -1), np.full(len(stray), lowest)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def best_pieces(vocab: Pieces, words: list[bytes]) -> list[bytes]:
    """The best piece ids of each non-empty word, as int32 bytes."""
    data = np.frombuffer(b"".join(words), np.uint8)
    limits = np.cumsum([0] + [len(w) for w in words])
    word = np.repeat(np.arange(len(words)), np.diff(limits))
    start, end, piece, score = _steps(vocab, data, limits)
    place = start - limits[word[start]]
    order = np.argsort(place, kind="stable")
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    bounds = np.searchsorted(place[order], np.arange(int(place.max()) + 2))
    goal = end + word[start]  # each word has one more node than bytes
    source = start + word[start]
    best, back = np.full(len(data) + len(words), -np.inf), np.zeros(len(data) + len(words), np.int64)
    best[limits[:-1] + np.arange(len(words))] = 0
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        total = best[source[a:b]] + score[a:b]
        better = np.flatnonzero(total > best[goal[a:b]])
        best[goal[a + better]] = total[better]
        back[goal[a + better]] = a + better
    first, at = limits[:-1] + np.arange(len(words)), limits[1:] + np.arange(len(words))
    owner, path = np.arange(len(words)), []
    while len(owner):
        step = back[at[owner]]
        path.append((owner, step))
        at[owner] = source[step]
        owner = owner[at[owner] > first[owner]]
    owner, step = (np.concatenate(x[::-1]) for x in zip(*path, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, step = owner[order], step[order]
    wide = np.where(piece[step] < 0, end[step] - start[step], 1)
    ids = np.repeat(piece[step], wide)
    lost = np.flatnonzero(ids < 0)
    inner = np.arange(len(ids)) - np.repeat(np.cumsum(wide) - wide, wide)
    ids[lost] = vocab.byte_ids[data[(np.repeat(start[step], wide) + inner)[lost]]]
    ends = np.cumsum(np.bincount(owner, wide, len(words)).astype(np.int64)) * 4
    raw = ids.astype(np.int32).tobytes()
    return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Encoder:
    """Encodes texts and remembers the words it has seen, up to `CACHED_BYTES`."""

    def __init__(self, vocab: Pieces):
        self.vocab, self.known, self.held = vocab, {}, 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Piece ids of each text as int32 bytes; an empty text has none."""
        split = _WORD.findall if self.vocab.words_apart else lambda text: [text]
        words = [split(b" " + text) if text else [] for text in texts]
        if self.held > CACHED_BYTES:
            self.known.clear()
            self.held = 0
        new = list(set().union(*words).difference(self.known))
        for first, end in slices(new, 1 << 16):
            found = best_pieces(self.vocab, new[first:end])
            self.held += sum(map(len, found)) + sum(map(len, new[first:end])) + 200 * len(found)
            self.known.update(zip(new[first:end], found, strict=True))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


def _decoded(contents: list[bytes], ends: list[int], ids: np.ndarray) -> list[bytes]:
    """Texts of consecutive pieces, without the space set before each text."""
    content = contents.__getitem__
    return [b"".join(map(content, ids[a:b].tolist()))[1:] for a, b in zip(ends, ends[1:], strict=False)]


def encode(text: Column, vocab: Pieces, spark: SparkSession) -> Column:
    """Column function: `piece_ids` of a text, and whether decoding them gives it back (`round_trip`).

    Null and empty texts have no pieces.
    """
    shared = spark.sparkContext.broadcast(vocab)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = byte_texts(batch)
            for first, end in slices(texts):
                own = texts[first:end]
                ids = encoder.encode(own)
                ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
                numbers = np.frombuffer(b"".join(ids), np.int32)
                same = [a == b for a, b in zip(own, _decoded(shared.value.contents, ends.tolist(), numbers), strict=True)]
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers))
                yield pa.StructArray.from_arrays([pieces, pa.array(same)], ["piece_ids", "round_trip"])

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "piece_ids array<int>, round_trip boolean").asNondeterministic()(text)


def decode(ids: Column, vocab: Pieces, spark: SparkSession) -> Column:
    """Column function: the text of piece ids. Null ids give an empty text."""
    shared = spark.sparkContext.broadcast(vocab.contents)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = _decoded(shared.value, batch.offsets.to_pylist(), batch.values.to_numpy(zero_copy_only=False))
            yield pa.array(texts, pa.binary()).cast(pa.string())

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "string").asNondeterministic()(F.coalesce(ids, F.array().cast("array<int>")))


def with_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """(id_col, n_pieces, piece_ids, round_trip) per row; round_trip says that decoding gives the text back."""
    coded = encode(F.col(text_col).cast("binary"), load_pieces(model_path), docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), coded.alias("r"))
    return found.select(F.col("id").alias(id_col), F.size("r.piece_ids").cast("long").alias("n_pieces"), "r.piece_ids", "r.round_trip")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, ready for training, with a check that the text can be restored."""
    return with_pieces(documents(spark, folder))
