"""A hidden Markov language model: latent states trained by Baum-Welch, exact likelihood of whole texts.

The states are learned in several training rounds from the most frequent words, one symbol each, and from
the endings of all others. One more round then counts in which states every other word stands, so that each
word above a fixed count has its own probabilities, however many such words there are. Rarer words share those
of the rare words that end alike, in proportion to their counts. Each round reads all training texts where they
lie, and only the expected counts are gathered and summed. A text's likelihood is computed by the scaled
forward recursion over all its tokens.

The table of words has no bound, so only its most frequent words are sent to the tasks. The others of a text
are joined to it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.samples import fold
from martlens.llm.text import LOWER_ASCII, documents, few_texts, row_id, slices, stored

END = b""  # the token after the last word; no word is empty
ADDED = 0.1  # added to every count
STATES = 8
ROUNDS = 5
SENT_WORDS = 300_000
OWN_SYMBOLS = 16_000
ENDINGS = 1024
ENDING_BYTES = 3
LEAST = 20  # a word seen this often has probabilities of its own
TRUST = 0.9  # how much a word's own states count against those of all words that end alike
UNIT = 256  # expected counts of words are summed as whole parts of this size, so their order does not matter
COUNTED_AT_ONCE = 130_000
TOKENS_AT_ONCE = 1 << 19


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, then the end."""
    return [*text.translate(LOWER_ASCII).split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all tokens of the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for texts in few_texts(batch.column(0)):
                for text in texts:
                    counts.update(tokens_of(text))
                    if len(counts) > COUNTED_AT_ONCE:
                        yield taken()
        yield taken()

    return texts.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What tasks know of the words. A sent word's place leads into `counts`; after them come the endings."""

    total: int
    distinct: int
    least_sent: float  # sent are the words whose level is at least this
    places: dict[bytes, int]
    counts: np.ndarray
    own: int  # the first words have a symbol of their own while the states are learned
    symbols: np.ndarray  # of each place
    symbol_tokens: np.ndarray  # of each symbol: tokens and distinct words in training
    symbol_words: np.ndarray

    @property
    def base(self) -> float:
        """log10 of what each word's count is divided by."""
        return math.log10(self.total + ADDED * (self.distinct + 1))

    @property
    def rare(self) -> np.ndarray:
        """Which sent words share their probabilities with others."""
        return (np.arange(len(self.counts)) >= self.own) & (self.counts < LEAST)


def ending(word: bytes) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def _ending() -> Column:
    """The same of the column `word`."""
    return F.pmod(F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)), F.lit(ENDINGS))


def _level() -> Column:
    """Words by the size of their count, in steps of about a tenth."""
    return F.floor(F.log2("n") * 8)


def vocabulary(counts: DataFrame, sent_words: int = SENT_WORDS, own_symbols: int = OWN_SYMBOLS) -> Vocabulary:
    """From a stored (word, n) table. At most `sent_words` words come to the driver, all those above some count."""
    levels = counts.groupBy(_level().alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    lowest, room = math.inf, sent_words
    for row in levels:
        room -= row.words
        if room < 0:
            break
        lowest = row.level
    sent = sorted(counts.where(_level() >= F.lit(lowest)).collect(), key=lambda r: (-r.n, r.word)) if lowest < math.inf else []
    own = min(own_symbols, len(sent))
    tokens, words = np.zeros(own + ENDINGS), np.zeros(own + ENDINGS)
    tokens[:own], words[:own] = [r.n for r in sent[:own]], 1
    for row in counts.groupBy(_ending().alias("ending")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        tokens[own + row.ending], words[own + row.ending] = row.n, row.words
    for row in sent[:own]:
        tokens[own + ending(row.word)] -= row.n
        words[own + ending(row.word)] -= 1
    places = {bytes(r.word): i for i, r in enumerate(sent)}
    symbols = np.array([i if i < own else own + ending(w) for w, i in places.items()] + list(range(own, own + ENDINGS)), np.int32)
    total, distinct = sum(r.n for r in levels), sum(r.words for r in levels)
    return Vocabulary(total, distinct, lowest, places, np.array([r.n for r in sent], np.float64), own, symbols, tokens, words)


_CODED = "places binary, n_tokens long, n_known long, base double, shared double, others array<binary>"


def coded(text: Column, vocab: Vocabulary, spark: SparkSession) -> Column:
    """Column function: the places of a text's tokens (int32), and of its sent words the sums of log10 counts.

    `base` adds up log10(count + 0.1) of all sent words, `shared` that of the rare ones. `others` holds the words
    that were not sent, in their order; their places are those of their endings.
    """
    shared = spark.sparkContext.broadcast(vocab)
    kinds = {"binary": pa.binary(), "long": pa.int64(), "double": pa.float64(), "array<binary>": pa.list_(pa.binary())}
    struct = pa.struct([(name, kinds[kind]) for name, kind in (c.split() for c in _CODED.split(", "))])

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = shared.value
        place, first_ending = v.places.get, len(v.places)
        base = np.append(np.log10(v.counts + ADDED), 0)
        rare = np.append(np.where(v.rare, base[:-1], 0), 0)
        def found(texts: list[bytes]) -> pa.StructArray:
            rows = []
            for text in texts:
                tokens = tokens_of(text)
                places = np.array([place(w, -1) for w in tokens], np.int32)
                sums = base[places].sum(), rare[places].sum()
                missing = np.flatnonzero(places < 0)
                others = [tokens[i] for i in missing.tolist()]
                places[missing] = [first_ending + ending(w) for w in others]
                rows.append((places.tobytes(), len(tokens), len(tokens) - len(others), *sums, others))
            columns = zip(*rows, strict=True) if rows else [()] * len(struct)
            return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, struct, strict=True)], fields=list(struct))

        for batch in batches:
            yield pa.concat_arrays([found([]), *map(found, few_texts(batch))])

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, _CODED).asNondeterministic()(text)


@dataclass
class Chain:
    """Start (state), moves (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emission: np.ndarray


def packed(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of many texts, step by step: at each step one symbol of every text that goes on.

    Returns the order of the texts (longest first), the symbols, and where each step starts.
    """
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than each step
    starts = np.concatenate([[0], np.cumsum(active)])
    symbols = np.empty(starts[-1], np.int32)
    for row, i in enumerate(order.tolist()):
        symbols[starts[: len(texts[i])] + row] = texts[i]
    return order, symbols, starts


def forward(chain: Chain, emission: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled state probabilities (place, state) and the scale of each place, from the emissions (place, state).

    The product of a text's scales is its likelihood.
    """
    states, scale = np.empty_like(emission), np.empty(len(emission), emission.dtype)
    ones = np.ones(len(chain.start), emission.dtype)
    before = None
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        now = states[a:b]
        now[:] = chain.start if before is None else before[: b - a] @ chain.moves
        now *= emission[a:b]
        scale[a:b] = now @ ones
        now /= scale[a:b, None]
        before = now
    return states, scale


def likelihoods(chain: Chain, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of symbols."""
    order, symbols, starts = packed(texts)
    logs = np.log10(forward(chain, np.take(chain.emission, symbols, axis=0), starts)[1].astype(np.float64))
    text = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    found = np.empty(len(texts))
    found[order] = np.bincount(text, logs, len(texts))
    return found


def smoothed(chain: Chain, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Of packed texts: each place's state probabilities given the whole text, expected moves, log10 likelihood."""
    emission = np.take(chain.emission, symbols, axis=0)
    states, scale = forward(chain, emission, starts)
    emission /= scale[:, None]
    moves = np.zeros(chain.moves.shape)
    later = np.ones((starts[1], len(chain.start)), emission.dtype)  # of each text at the step after
    back = np.ascontiguousarray(chain.moves.T)
    bounds = starts.tolist()
    for t in range(len(bounds) - 2, 0, -1):
        a, b, before = bounds[t], bounds[t + 1], bounds[t - 1]
        ahead = emission[a:b]
        ahead *= later[: b - a]
        moves += states[before : before + b - a].T @ ahead
        states[a:b] *= later[: b - a]
        later[: b - a] = ahead @ back
    states[: starts[1]] *= later
    return states, moves * chain.moves, float(np.log10(scale.astype(np.float64)).sum())


def expected_counts(chain: Chain, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts of some texts: starts, moves and emissions, and the log10 likelihood."""
    _, symbols, starts = packed(texts)
    states, moves, total = smoothed(chain, symbols, starts)
    emitted = np.stack([np.bincount(symbols, row, len(chain.emission)) for row in states.T], 1)
    return states[: starts[1]].sum(0, dtype=np.float64), moves, emitted, total


def _groups(places: list[bytes]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Texts of about the same length together, each group of bounded size."""
    order = sorted(range(len(places)), key=lambda i: len(places[i]))
    ordered = [places[i] for i in order]
    for first, end in slices(ordered, 4 * TOKENS_AT_ONCE):
        yield order[first:end], [np.frombuffer(s, np.int32) for s in ordered[first:end]]


def _normal(counts: np.ndarray, axis: int) -> np.ndarray:
    return (counts / counts.sum(axis, keepdims=True)).astype(np.float32)


def train(texts: DataFrame, vocab: Vocabulary, states: int = STATES, rounds: int = ROUNDS, seed: int = 11) -> Chain:
    """Baum-Welch over all rows of `texts` (places). Each round adds up the counts that the tasks expect."""
    rng, spark = np.random.default_rng(seed), texts.sparkSession
    usual = (vocab.symbol_tokens + ADDED) / (vocab.symbol_tokens + ADDED).sum()
    chain = Chain(
        _normal(np.ones(states), 0),
        _normal(np.ones((states, states)) + 20 * states * np.eye(states), 1),
        _normal(usual[:, None] * rng.gamma(2, 1, (len(usual), states)), 0),
    )
    names = [f"s{i}" for i in range(states)]
    schema = ", ".join(["place int", *(f"{n} double" for n in names)])
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((chain, vocab.symbols))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (model, symbols), total = shared.value, None
            for batch in batches:
                for _, group in _groups(batch.column(0).to_pylist()):
                    start, moves, emitted, _ = expected_counts(model, [symbols[t] for t in group])
                    own = np.concatenate([start[None], moves, emitted])
                    total = own if total is None else total + own
            if total is not None:
                used = np.flatnonzero(total.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c) for c in total[used].T)], ["place", *names])

        sums = np.zeros((1 + states + len(usual), states))
        for row in texts.select("places").mapInArrow(count, schema).groupBy("place").agg(*(F.sum(n) for n in names)).collect():
            sums[row[0]] = row[1:]
        shared.unpersist()
        chain = Chain(_normal(sums[0] + 1, 0), _normal(sums[1 : states + 1] + 1, 1), _normal(sums[states + 1 :] + usual[:, None], 0))
    return chain


def with_others(places: np.ndarray, others: list[bytes], first_ending: int, numbers: dict[bytes, int]) -> np.ndarray:
    """The places of a text, where the words that were not sent get numbers of their own after the endings."""
    if not others:
        return places
    found = places.copy()
    found[places >= first_ending] = [first_ending + ENDINGS + numbers.setdefault(w, len(numbers)) for w in others]
    return found


def word_states(texts: DataFrame, vocab: Vocabulary, chain: Chain) -> DataFrame:
    """(word, n, in_state): how often each word without a symbol stands in each state, in parts of UNIT.

    Reads `texts` (places, others). All words but the first `vocab.own` ones are in the result.
    """
    shared = texts.sparkSession.sparkContext.broadcast((vocab, chain))
    names = [f"s{i}" for i in range(len(chain.start))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, model = shared.value
        sent, first_ending = pa.array(list(v.places), pa.binary()), len(v.places)
        for batch in batches:
            # Each word that was not sent is kept once, and the texts refer to it by its number.
            listed = batch.column(1)
            ends = np.append(0, np.cumsum(pc.list_value_length(listed).to_numpy(zero_copy_only=False)))
            words = listed.flatten().dictionary_encode()
            numbers = words.indices.to_numpy() + np.int32(first_ending + ENDINGS)
            symbols = np.concatenate([v.symbols, np.array([v.own + ending(w.as_py()) for w in words.dictionary], np.int32)])
            sums = np.zeros((1 + len(names), len(symbols)))
            for rows, group in _groups(batch.column(0).to_pylist()):
                texts = []
                for i, text in zip(rows, group, strict=True):
                    own = text.copy()
                    own[text >= first_ending] = numbers[ends[i] : ends[i + 1]]
                    texts.append(own)
                _, places, starts = packed(texts)
                states, _, _ = smoothed(model, symbols[places], starts)
                for total, row in zip(sums, (None, *states.T), strict=True):
                    total += np.bincount(places, row, len(symbols))
            used = v.own + np.flatnonzero(sums[0, v.own :])
            # No text refers to an ending here, so the numbers after the sent words skip them.
            known = pa.concat_arrays([sent, words.dictionary]).take(pa.array(np.where(used < first_ending, used, used - ENDINGS)))
            whole = [np.rint(total[used] * unit).astype(np.int64) for total, unit in zip(sums, (1, *[UNIT] * len(names)), strict=True)]
            yield pa.RecordBatch.from_arrays([known, *map(pa.array, whole)], ["word", "n", *names])

    schema = ", ".join(["word binary", "n long", *(f"{s} long" for s in names)])
    found = texts.select("places", "others").mapInArrow(count, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *names)))
    return found.select("word", "n", F.array(*names).alias("in_state"))


@dataclass
class WordModel:
    """The chain with the emissions of all places, and what gives a word beyond them its own."""

    chain: Chain  # its symbols are places
    endings: np.ndarray  # probability of each ending (ending, state)
    in_state: np.ndarray  # expected counts of all words with an ending (ending, state)
    room: np.ndarray  # tokens with an ending, with what is added to each count

    def emissions(self, ends: np.ndarray, room: np.ndarray, in_state: np.ndarray) -> np.ndarray:
        """(word, state) of words with these endings, counts with what is added to them, and expected counts.

        Over all words with an ending, known or not, they add up to the probability of the ending.
        """
        share = (room / self.room[ends])[:, None]
        own = (in_state + share) / (self.in_state[ends] + 1)
        return (self.endings[ends] * (TRUST * own + (1 - TRUST) * share)).astype(np.float32)


def word_model(words: DataFrame, vocab: Vocabulary, chain: Chain) -> WordModel:
    """From the stored result of `word_states`. The driver sees its sent words, and sums for each ending."""
    n_states, own = len(chain.start), vocab.own
    in_state, rare_in_state = np.zeros((ENDINGS, n_states)), np.zeros((ENDINGS, n_states))
    rare_room = np.full(ENDINGS, ADDED)
    states = [F.col("in_state")[i] for i in range(n_states)]
    is_rare = F.col("n") < LEAST
    sums = words.groupBy(_ending().alias("ending"), is_rare.alias("rare")).agg(F.sum("n") + ADDED * F.count("*"), *map(F.sum, states))
    for end, rare, room, *found in sums.collect():
        in_state[end] += found
        if rare:
            rare_in_state[end] = found
            rare_room[end] += room
    room = vocab.symbol_tokens[own:] + ADDED * (vocab.symbol_words[own:] + 1)
    model = WordModel(chain, chain.emission[own:], in_state / UNIT, room)
    # A rare word has this times its count, with what is added to it.
    rare = model.emissions(np.arange(ENDINGS), rare_room, rare_in_state / UNIT) / rare_room[:, None].astype(np.float32)
    emission = np.concatenate([chain.emission[:own], rare[vocab.symbols[own:] - own]])
    often = words.where(~is_rare & (_level() >= F.lit(vocab.least_sent))).toArrow() if own < len(vocab.counts) else None
    if often is not None and len(often):
        places = np.array([vocab.places[w] for w in often["word"].to_pylist()])
        counted = often["in_state"].combine_chunks().flatten().to_numpy().reshape(-1, n_states) / UNIT
        emission[places] = model.emissions(vocab.symbols[places] - own, vocab.counts[places] + ADDED, counted)
    model.chain = Chain(chain.start, chain.moves, emission)
    return model


def likelihood_of(places: Column, others: Column, found: Column, model: WordModel, first_ending: int, spark: SparkSession) -> Column:
    """Column function: log10 probability of a text, but for the counts of its rare words.

    `found` lists what is known of those of the `others` that have probabilities of their own (word, n, in_state).
    """
    shared = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        m = shared.value
        for batch, words, known in batches:
            likely = np.zeros(len(batch))
            for rows, group in _groups(batch.to_pylist()):
                chain, texts = m.chain, group
                own = {k["word"]: k for i in rows for k in known[i].as_py() or ()}
                if own:
                    numbers: dict[bytes, int] = {}
                    texts = [with_others(t, words[i].as_py(), first_ending, numbers) for i, t in zip(rows, group, strict=True)]
                    ends = np.array([ending(w) for w in numbers])
                    more = chain.emission[first_ending + ends]
                    at = [i for i, w in enumerate(numbers) if w in own]
                    facts = [own[w] for w in numbers if w in own]
                    room, in_state = np.array([f["n"] for f in facts]) + ADDED, np.array([f["in_state"] for f in facts]) / UNIT
                    more[at] = m.emissions(ends[at], room, in_state)
                    chain = Chain(chain.start, chain.moves, np.concatenate([chain.emission, more]))
                likely[rows] = likelihoods(chain, texts)
            yield pa.array(likely)

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "double").asNondeterministic()(places, others, found)


def text_likelihoods(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every row of a Parquet table with a model of those that are not `held_out`.

    Returns id_col, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (from
    word counts alone) and score, both log10 probabilities of the whole text. A null text is empty: its
    only token is the end. Words never seen in training have a count of 0, to which 0.1 is added as to all.
    """
    spark = docs.sparkSession
    slim = docs.select(row_id(docs).alias("row_id"), F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    counts = stored(word_counts(slim.where("not held_out")), "markov")
    vocab = vocabulary(counts)
    texts = stored(slim.select("row_id", "id", "held_out", coded(F.col("text").cast("binary"), vocab, spark).alias("c")).select("row_id", "id", "held_out", "c.*"), "markov")
    learned = texts.where("not held_out")
    chain = train(learned, vocab, states, rounds)
    words = stored(word_states(learned, vocab, chain), "markov")
    model = word_model(words, vocab, chain)
    often, count = F.col("n") >= LEAST, F.log10(F.col("n") + ADDED)
    seen = texts.select("row_id", F.explode("others").alias("word")).join(words, "word")
    seen = seen.groupBy("row_id").agg(
        F.count("*").alias("seen"),
        F.sum(count).alias("seen_base"),
        F.sum(F.when(~often, count).otherwise(0.0)).alias("seen_shared"),
        F.collect_set(F.when(often, F.struct("word", "n", "in_state"))).alias("found"),
    )
    known = texts.join(seen, "row_id", "left")
    likely = likelihood_of(F.col("places"), F.col("others"), F.col("found"), model, len(vocab.places), spark)
    nothing, none = F.lit(0), F.lit(0.0)
    unseen = (F.size("others") - F.coalesce("seen", nothing)) * math.log10(ADDED)
    return known.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", nothing)).alias("n_known"),
        F.lit(vocab.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("seen_base", none) + unseen - F.col("n_tokens") * vocab.base).alias("base_score"),
        (likely + F.col("shared") + F.coalesce("seen_shared", none) + unseen).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus, to find junk. A tenth of the rows is held out."""
    return text_likelihoods(documents(spark, folder), fold("doc_id", 10) == 0)
