"""Texts that say the same thing over and over: every periodic run of words.

A run is a stretch of words that repeats itself at least twice: words one period apart are equal, no
smaller period does, and no neighbouring word continues it. All runs of all texts are found exactly:

* Short periods are scanned directly, one comparison of the text with itself per period.
* Longer periods are searched in scales, each for periods from twice to four times the length of its
  word groups. Each window of groups keeps the place of its smallest hash. Inside a run, windows one
  period apart hold the same words and so keep the same group: equal groups at such a distance are
  seeds, which are extended word by word as far as they go.
* A group that itself repeats within half its length would be kept at very many places. Such groups
  lie in runs of earlier scales and are passed over. A longer run can consist of nothing else only where
  two runs of one short period meet, so each such meeting adds a seed for every period around it.

The work grows nearly in proportion to the text, also for texts of a single repeated word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.text import byte_texts, mix64, slices

SHORTEST_RUN = 12
FIRST_GROUP = 8  # words in a group of the first scale; direct scans cover periods below twice that
_NEVER = np.uint64(2**64 - 1)

Runs = dict[tuple[int, int], int]  # (first word, word after the last) of each run, and its period


def scan_lag(keys: np.ndarray, lag: int, shortest: int, runs: Runs) -> None:
    """Add the runs of period `lag`; those of its divisors must be known."""
    same = np.zeros(max(len(keys) - lag, 0) + 2, np.int8)
    same[1:-1] = keys[lag:] == keys[: max(len(keys) - lag, 0)]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + lag
    long = ends - starts >= max(shortest, 2 * lag)
    for run in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        runs.setdefault(run, lag)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value of each window, the first one if several; `width` is a power of two."""
    places, step = np.arange(len(values)), 1
    while step < width:
        later = values[step:] < values[: max(len(values) - step, 0)]
        places = np.where(later, places[step:], places[: len(later)])
        values = np.minimum(values[step:], values[: len(later)])
        step *= 2
    return np.unique(places[values < _NEVER])


def equal_pairs(places: np.ndarray, names: np.ndarray, nearest: int, farthest: int) -> Iterator[np.ndarray]:
    """(distance, place) of all places of one name that are `nearest` to `farthest` - 1 apart."""
    order = np.lexsort((places, names))
    places, names = places[order], names[order]
    for t in range(1, len(places)):
        apart = places[t:] - places[:-t]
        near = (names[t:] == names[:-t]) & (apart < farthest)
        if not near.any():
            return
        near &= apart >= nearest
        yield np.stack([apart[near], places[:-t][near]], 1)


def meetings(keys: np.ndarray, runs: Runs, longest_period: int, nearest: int, farthest: int) -> Iterator[np.ndarray]:
    """(distance, place) of seeds where two runs of one period of at most `longest_period` meet."""
    long = sorted((period, *run) for run, period in runs.items() if period <= longest_period and run[1] - run[0] >= nearest)
    for (period, start, end), (other, second, last) in zip(long, long[1:], strict=False):
        if period == other and second <= end < len(keys):
            lags = np.arange(nearest, min(farthest, end - start + 1, last - second + 1))
            lags = lags[keys[end - lags] == keys[end]]
            yield np.stack([lags, end - lags], 1)


def equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches have in common from their start."""
    at, step, size = 0, 64, min(len(left), len(right))
    while at < size:
        differ = left[at : min(at + step, size)] != right[at : min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


def find_runs(keys: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """(start, end, period) of every run of at least `shortest` words, by start and then period.

    `keys` holds the words of several texts one after another, the longest text first; words are equal
    if their keys are, and words of different texts never are. `sizes` are the texts' word counts.
    """
    runs: Runs = {}
    for lag in range(1, 2 * FIRST_GROUP):
        scan_lag(keys, lag, min(shortest, FIRST_GROUP), runs)
    group, hashes = 1, mix64(keys)
    while len(sizes) and 4 * group <= sizes[0]:
        # Texts that are too short for the scale's periods stand at the end.
        keys = keys[: sizes[sizes >= 4 * group].sum()]
        hashes = hashes[: len(keys) - group + 1]
        if group >= FIRST_GROUP:
            nearest, farthest = 2 * group, 4 * group
            periodic = np.zeros(len(keys) + 1, np.int64)
            for (start, end), period in runs.items():
                if 2 * period <= group <= end - start and end <= len(keys):
                    periodic[start] += 1
                    periodic[end - group + 1] -= 1
            names = np.where(np.cumsum(periodic)[: len(hashes)] > 0, _NEVER, hashes)
            places = window_minima(names, group)
            seeds = [*equal_pairs(places, names[places], nearest, farthest), *meetings(keys, runs, group // 2, nearest, farthest)]
            done = (0, 0)  # distance and end of the stretch last read
            for lag, place in np.unique(np.concatenate(seeds), axis=0).tolist() if seeds else ():
                if (lag, place) < done:
                    continue
                end = place + equal_words(keys[place:], keys[place + lag :])
                start = place - equal_words(keys[:place][::-1], keys[: place + lag][::-1])
                done = (lag, end)
                if end - start >= lag:
                    runs.setdefault((start, end + lag), lag)
        hashes = mix64(hashes[: max(len(hashes) - group, 0)] * np.uint64(0x9E3779B97F4A7C15) + hashes[group:])
        group *= 2
    found = sorted((start, period, end) for (start, end), period in runs.items() if end - start >= shortest)
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def texts_runs(texts: list[bytes], shortest: int = SHORTEST_RUN) -> Iterator[tuple[list[dict], bytes]]:
    """For each text its runs, and the text without their repetitions; see `periodic_runs`."""
    for first, last in slices(texts):
        words = [text.split() for text in texts[first:last]]
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-sizes, kind="stable")
        names: defaultdict[bytes, int] = defaultdict()
        names.default_factory = names.__len__
        keys = np.fromiter((names[w] for i in order for w in words[i]), np.int64, int(sizes.sum()))
        keys += np.repeat(np.arange(len(words)), sizes[order]) * len(names)
        runs = find_runs(keys, sizes[order], shortest)
        ends = np.cumsum(sizes[order])
        found: list[tuple[list[dict], bytes]] = [([], b"")] * len(words)
        cuts = np.searchsorted(runs[:, 0], ends)
        for i, end, own in zip(order.tolist(), ends.tolist(), np.split(runs, cuts[:-1]), strict=True):
            kept = words[i]
            if len(own):
                own = own - [end - len(kept), end - len(kept), 0]
                gone = np.zeros(len(kept) + 1, np.int64)
                np.add.at(gone, own[:, 0] + own[:, 2], 1)
                np.add.at(gone, own[:, 1], -1)
                kept = [w for w, n in zip(kept, np.cumsum(gone).tolist(), strict=False) if not n]
            listed = [{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()]
            found[i] = (listed, b" ".join(kept))
        yield from found


def periodic_runs(text: Column, shortest: int = SHORTEST_RUN) -> Column:
    """Column function: struct of `runs`, the text's periodic runs, and `collapsed`, the text without their repetitions.

    Words are parted by ASCII white space. A run has `start` (word number from 0), `length` (`shortest`
    words and two periods at least) and its smallest `period`; runs are listed by start, then period. Of
    each run only the first period stays in `collapsed`, whose words are joined by one space. Null and
    blank texts have no runs and an empty `collapsed`.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    struct = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.binary())])

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = list(texts_runs(byte_texts(batch), shortest))
            yield pa.array([{"runs": runs, "collapsed": kept} for runs, kept in rows], struct)

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    found = F.arrow_udf(read, kind).asNondeterministic()(text.cast("binary"))
    return found


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the first one if several have its length (then the one of the smallest period),
    and null without runs. `exponent_milli` says how often it repeats, in thousandths. Rows with null or
    repeated identifiers are reported like any other.
    """
    found = docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("_found")).select(id_col, "_found.*")
    # The greatest struct has the greatest length, then the smallest start and period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("_best")
    return found.withColumn("_best", F.array_max(ranked)).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-best["start"]).alias("start"),
        best["length"].alias("length"),
        (-best["period"]).alias("period"),
        F.call_function("div", best["length"] * 1000, -best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
