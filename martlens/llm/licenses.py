"""License notices in texts, by an exact set-similarity join with notice templates.

A template matches where a short stretch of text holds at least four fifths of its distinct words; the
stretch may be a quarter longer than the template. Texts are read in overlapping blocks that are at least
twice as long as such a stretch. Words are ordered by how often they occur in the corpus, rarest first: a
match must share one of the template's first few words, its prefix, so blocks without any are never
compared. Length and position then rule out most of the rest, and what is left is counted exactly.
Phrases are templates that must stand in the text word for word.

Notices of different licenses can differ in a single word or version number. A notice therefore counts
only if the same stretch also holds, word for word, one of the marks that tell its license from the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.text import byte_texts, documents, slices, split_words

CONTAINMENT = 0.8
SHORTEST_STRIDE = 32  # words between blocks; longer templates have longer blocks

# Phrases that mark a license wherever they stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of common licenses, with whole headers and disclaimers, and their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This program is free software: you can redistribute it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "This library is free software under the terms of the GNU Lesser General Public License": "lgpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives License": "cc-by-nd",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required
    by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""": "apache-2.0",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
    THE SOFTWARE.""": "mit",
    """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
    details.""": "gpl",
    """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
    of this software, even if advised of the possibility of such damage.""": "bsd",
}

# What tells a license from those with nearly the same notice; one of its marks is enough. A label
# without marks needs none.
MARKS = {
    "apache-2.0": ("apache license version 2", "apache license v2", "apache license 2", "apache software license version 2", "apache 2"),
    "mit": ("mit license", "under the mit", "under mit", "person obtaining a copy of this software", "person obtaining a copy of software", "the authors or copyright holders"),
    "gpl": ("gnu general", "gnu gpl"),
    "lgpl": ("lesser general", "gnu lesser"),
    "mpl-2.0": ("mozilla public license v 2", "mozilla public license version 2", "mozilla public license 2"),
    "cc-by": ("attribution license", "attribution 1", "attribution 2", "attribution 3", "attribution 4", "attribution international", "attribution unported", "attribution generic"),
    "cc-by-nc": ("by nc", "attribution noncommercial", "attribution non commercial"),
    "cc-by-sa": ("by sa", "nc sa", "attribution sharealike", "attribution share alike", "commercial sharealike", "commercial share alike", "noncommercial sharealike", "noncommercial share alike"),
    "cc-by-nd": ("by nd", "nc nd", "attribution noderivatives", "attribution noderivs", "attribution no derivatives", "commercial noderivs", "noncommercial noderivatives", "noncommercial noderivs"),
}


@dataclass
class Template:
    label: str
    phrase: tuple[int, ...]  # word ranks in order, if it must stand word for word
    ranks: frozenset[int]
    needed: int
    marks: tuple[tuple[int, ...], ...]  # one of them must stand word for word in the stretch, if there are any
    reach: int  # words that a stretch may have


@dataclass
class TemplateIndex:
    """Templates over word ranks (1 is the rarest). For each stride between blocks: prefix words and their templates."""

    ranks: dict[bytes, int]
    templates: list[Template]
    by_prefix: dict[int, dict[int, list[int]]]


def template_words(phrases: dict[str, str], notices: dict[str, str]) -> list[bytes]:
    marks = [mark for label in set(notices.values()) for mark in MARKS.get(label, ())]
    return sorted({w for text in [*phrases, *notices, *marks] for w in split_words(text.encode())})


def places_of(phrase: tuple[int, ...], ranks: list[int]) -> list[int]:
    """Where a phrase stands word for word."""
    return [i for i in range(len(ranks) - len(phrase) + 1) if tuple(ranks[i : i + len(phrase)]) == phrase]


def index_templates(counts: dict[bytes, int], phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> TemplateIndex:
    """Order the templates' words by `counts` and index each template under its prefix."""
    order = sorted(template_words(phrases, notices), key=lambda w: (counts.get(w, 0), w))
    ranks = {w: i + 1 for i, w in enumerate(order)}
    index = TemplateIndex(ranks, [], {})
    for text, label, exact in [*((t, v, True) for t, v in phrases.items()), *((t, v, False) for t, v in notices.items())]:
        words = tuple(ranks[w] for w in split_words(text.encode()))
        if not words:
            raise ValueError(f"a template without words: {text!r}")
        own = frozenset(words)
        needed = len(own) if exact else max(1, int(np.ceil(containment * len(own) - 1e-9)))
        reach = len(words) if exact else int(np.ceil(len(words) / containment - 1e-9))
        stride = max(SHORTEST_STRIDE, 1 << (reach - 1).bit_length())
        for rank in sorted(own)[: len(own) - needed + 1]:
            index.by_prefix.setdefault(stride, {}).setdefault(rank, []).append(len(index.templates))
        marks = () if exact else tuple(tuple(ranks[w] for w in split_words(m.encode())) for m in MARKS.get(label, ()))
        index.templates.append(Template(label, words if exact else (), own, needed, marks, reach))
    return index


def word_counts(texts: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """How often each of a few `words` occurs in the whole column `text`."""
    place = {w: i for i, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(place) + 1, np.int64)
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                totals += np.bincount([place.get(w, len(place)) for w in split_words(text)] or [len(place)], minlength=len(place) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(place))), pa.array(totals[:-1])], ["word", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {words[r.word]: r.n for r in rows.collect()}


def block_matches(index: TemplateIndex, stride: int, block: list[int]) -> Iterator[Template]:
    """Every template of a stride whose words a block holds in number. Rank 0 is any other word."""
    present = sorted(set(block) - {0})
    tried = set()
    for place, rank in enumerate(present):
        for t in index.by_prefix[stride].get(rank, ()):
            template = index.templates[t]
            if t in tried or len(present) - place < template.needed:
                continue
            tried.add(t)
            if len(template.ranks.intersection(present)) >= template.needed:
                yield template


def stretch_share(template: Template, block: list[int]) -> float:
    """The largest share of the template's words in a stretch of the block that also holds a mark; 0 if too few."""
    last_start = max(len(block) - template.reach, 0)
    marked = np.zeros(last_start + 1, bool) if template.marks else np.ones(last_start + 1, bool)
    for mark in template.marks:
        for at in places_of(mark, block):
            marked[max(at + len(mark) - template.reach, 0) : at + 1] = True
    held, most = Counter(r for r in block[: template.reach] if r in template.ranks), 0
    for start, mark in enumerate(marked.tolist()):
        most = max(most, len(held)) if mark else most
        if start < last_start:
            gone, new = block[start], block[start + template.reach]
            if gone in held:
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            if new in template.ranks:
                held[new] += 1
    return most / len(template.ranks) if most >= template.needed else 0.0


def scan(index: TemplateIndex, texts: list[bytes]) -> Iterator[dict]:
    """Licenses of each text; see `license_scan`."""
    rank, prefixes = index.ranks.get, {}
    for stride, by_prefix in index.by_prefix.items():
        prefixes[stride] = np.zeros(len(index.ranks) + 1, bool)
        prefixes[stride][list(by_prefix)] = True
    for first, end in slices(texts):
        for text in texts[first:end]:
            words = [rank(w, 0) for w in split_words(text)]
            known = np.array(words, np.int64)
            places: list[int] = []
            base, labels, score = set(), set(), 0.0
            for stride, prefix in prefixes.items():
                hits = np.flatnonzero(prefix[known]) // stride
                for block in np.unique(np.concatenate([hits, hits[hits > 0] - 1])).tolist():
                    start = block * stride
                    ranks = words[start : start + 2 * stride]
                    for template in block_matches(index, stride, ranks):
                        if template.phrase:
                            own = [start + i for i in places_of(template.phrase, ranks) if i < stride]
                            places += own
                            share = float(bool(own))
                            base |= {template.label} if own else set()
                        else:
                            share = stretch_share(template, ranks)
                        labels |= {template.label} if share else set()
                        score = max(score, share)
            yield {
                "n_words": len(words),
                "n_base": len(places),
                "first_word": min(places, default=None),
                "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(labels)),
                "score": score,
            }


_RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_scan(text: Column, index: TemplateIndex, spark: SparkSession) -> Column:
    """Column function: the licenses named in a text.

    n_base counts the places of phrases, first_word and last_word are the smallest and largest of them
    (null if none). `labels` holds the phrases' and the notices' labels, empty if none; a phrase names the
    family, so a CC BY-NC notice has both `cc-by` and `cc-by-nc`. `score` is the largest share of a matched
    template's words found in one stretch.
    """
    shared = spark.sparkContext.broadcast(index)
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    struct = pa.struct([(name, kinds[kind]) for name, kind in (c.split() for c in _RESULT.split(", "))])

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(scan(shared.value, byte_texts(batch))), struct)

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, _RESULT).asNondeterministic()(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, to decide what may be trained on."""
    docs = documents(spark, folder)
    index = index_templates(word_counts(docs, template_words(PHRASES, NOTICES)))
    return docs.select("doc_id", license_scan(F.col("text").cast("binary"), index, spark).alias("r")).select("doc_id", "r.*")
