"""Small document tables with odd rows. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, `_metadata` string"


def table(spark, folder, texts, name="documents", langs=None):
    """A Parquet table of (doc_id, text) pairs; its extra columns have names that operators might use."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, "web", len(t or ""), "r", None) for (i, t), lang in zip(texts, langs, strict=True)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def odd_texts(seed=1):
    """Null, empty and blank texts, repeated rows and keys, accents, a very long text and copies with small changes."""
    pick = random.Random(seed)
    words = ["red", "Green", "blue", "été", "straße", "日本", "a", "of", "x-1", "don't", "cc", "by", "42", " wide"]
    prose = lambda n: " ".join(pick.choice(words) + pick.choice(["", "", ".", str(pick.randrange(90))]) for _ in range(n))
    whole = [prose(pick.randrange(1, 80)) for _ in range(25)]
    texts = [None, "", " \n\t", "...", "a", *whole, whole[0], whole[0], whole[1].replace(" ", "\n"), f" {whole[2]} "]
    texts += [whole[3] + " " + whole[4], whole[4] + " tail", "start " + whole[4], prose(20_000), "z" * 150_000]
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    return [*rows, (None, whole[5]), (3, whole[6]), (3, whole[6]), (None, None)]
