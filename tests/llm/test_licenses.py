import math
import re

from odd_documents import odd_texts, table
from pyspark.sql import functions as F

from martlens.llm import licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text):
    words = _words(text)
    at = [(i, v) for p, v in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places, labels = [i for i, _ in at], {v for _, v in at}
    base, score = ",".join(sorted(labels)), 1.0 if at else 0.0
    for notice, label in licenses.NOTICES.items():
        own, reach = set(_words(notice)), math.ceil(len(_words(notice)) / licenses.CONTAINMENT - 1e-9)
        marks = licenses.MARKS.get(label, ("",))
        for start in range(max(len(words) - reach, 0) + 1):
            stretch = words[start : start + reach]
            share = len(own.intersection(stretch)) / len(own)
            if share >= licenses.CONTAINMENT - 1e-9 and any(f" {m} ".replace("  ", " ") in f" {' '.join(stretch)} " for m in marks):
                labels.add(label)
                score = max(score, share)
    return len(words), len(at), min(places, default=None), max(places, default=None), base, ",".join(sorted(labels)), score


def test_every_stretch_that_meets_the_threshold_is_found(spark, scratch):
    filler = "word " * 50
    texts = odd_texts() + [
        (100, "CC BY, all rights reserved. cc by"),
        (101, filler + "licensed under the apache license version 2.0" + filler),
        (102, "Permission granted hereby, free of charge, any person obtaining a copy of software"),
        (103, "cc byte"),
        (104, "the gnu general public license. This program is free software you can redistribute it under the terms of"),
        (105, "version apache"),
    ]
    headers = [n for n in licenses.NOTICES if len(n) > 300]
    texts += [(200 + i, filler * (i + 1) + " and ".join(n.split("and")[: -1 or None]) + filler) for i, n in enumerate(headers)]
    docs = table(spark, scratch, texts)
    counts = licenses.word_counts(docs, licenses.template_words(licenses.PHRASES, licenses.NOTICES))
    assert counts[b"by"] == sum(_words(t).count("by") for _, t in texts)
    rows = docs.select("doc_id", licenses.license_scan(F.col("text").cast("binary"), licenses.index_templates(counts), spark).alias("r")).select("doc_id", "r.*")
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, rows.collect()), key=key) == sorted([(i, *_expected(t)) for i, t in texts], key=key)


def test_nearly_equal_notices_are_told_apart():
    expected = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY 4.0. Elle a vendu sa maison.": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "Released under the MIT License": "mit",
        "Released under the ISC License": "",
        "Released under the ISC License. It is shorter than the MIT License.": "",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.0": "",
        "Licensed under the Educational Community License, Version 2.0": "",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "",
    }
    found = licenses.scan(licenses.index_templates({}), [text.encode() for text in expected])
    assert {text: r["labels"] for text, r in zip(expected, found, strict=True)} == expected


def test_long_headers_and_disclaimers():
    """Whole headers with a tenth of their words changed, far into a text; a template may have any length."""
    long = " ".join(f"w{i}" for i in range(200))
    notices = {n: v for n, v in licenses.NOTICES.items() if len(n) > 300} | {long: "long"}
    index = licenses.index_templates({}, notices=notices)
    changed = [" ".join("other" if i % 10 == 5 else w for i, w in enumerate(_words(n))) for n in [*notices][-2:]]
    for text, label in [*notices.items(), *zip(changed, [*notices.values()][-2:], strict=True)]:
        (found,) = licenses.scan(index, [("word " * 777 + text + " word" * 99).encode()])
        assert label in found["labels"].split(",")
    (none,) = licenses.scan(index, [(" word word ".join(long.split())).encode()])
    assert none["labels"] == ""
