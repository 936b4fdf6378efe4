import hashlib
import re

import pytest
from odd_documents import odd_texts, table
from pyspark.sql import functions as F

from martlens.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, content in items:
        own = _words(content)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item or "")
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def _case():
    texts = odd_texts()
    by_id = {i: t for i, t in texts}
    long = _words(by_id[10])
    items = [("b2", by_id[7]), ("b1", " ".join(long[:12])), ("b1", " ".join(long[5:30])), ("b10", "Red"), ("b3", None), (None, "a of"), ("b4", " ".join(_words(by_id[38])[500:511]))]
    texts += [(100 + i, f"x {' '.join(long[i : i + 10])} y") for i in range(5)] + [(110, " ".join(long[:9]))]
    return texts, items


@pytest.mark.parametrize("bits", [15, 27])
def test_hits_match_a_plain_search(spark, scratch, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", bits)
    texts, items = _case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontamination.contamination(table(spark, scratch, texts), benchmark).collect()
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, rows), key=key) == sorted([(i, *_expected(t, items)) for i, t in texts], key=key)


def test_clean_texts_stay_with_all_columns(spark, scratch):
    docs = table(spark, scratch, [(1, "one two"), (2, None), (3, "THREE four"), (3, "five")])
    benchmark = spark.createDataFrame([("i", "three, four!")], "item_id string, text string")
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "five", "one two"]
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == 4


def test_column_names_with_dots_and_an_empty_table(spark, scratch):
    benchmark = spark.createDataFrame([("i", "three, four!")], "item_id string, text string")
    docs = table(spark, scratch, [(1, "three four"), (2, "five")])
    docs.withColumn("a.b", F.lit(1)).write.parquet(f"{scratch}/dots")
    kept = decontamination.without_benchmark(spark.read.parquet(f"{scratch}/dots"), benchmark)
    assert [r["a.b"] for r in kept.collect()] == [1]
    assert decontamination.contamination(table(spark, scratch, [], "none"), benchmark).count() == 0
