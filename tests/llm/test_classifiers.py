import random

import numpy as np
from odd_documents import odd_texts, table
from pyspark.sql import functions as F

from martlens.llm import language, recurrent, toxicity

WORDS = {"en": "the of and with that from have this".split(), "fr": "le été avec pour dans être où mais".split()}


def _prose(pick, lang, n):
    return " ".join(pick.choice(WORDS[lang]) for _ in range(n))


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    layer = {k: v.astype(np.float64) for k, v in recurrent.layer(3, 4, rng).items()}
    x, mask = rng.normal(size=(5, 3, 2)), np.ones((5, 1, 2))
    mask[3:, 0, 1] = 0
    aim = rng.normal(size=(5, 8, 2))
    tape = []
    recurrent.forward(layer, x, mask, tape)
    grads, _ = recurrent.backward(layer, x, mask, tape, aim)
    for name in ("w", "u", "b"):
        place = (1, 2, 0)
        loss = []
        for step in (1e-2, -1e-2):
            layer[name][place] += step
            loss.append((recurrent.forward(layer, x, mask) * aim).sum())
            layer[name][place] -= step
        assert abs((loss[0] - loss[1]) / 2e-2 - grads[name][place]) < 1e-2


def test_languages_are_learned_and_odd_texts_have_a_result(spark, scratch):
    pick = random.Random(2)
    langs = [("en", "fr")[i % 2] for i in range(400)]
    docs = table(spark, scratch, [(i, _prose(pick, lang, pick.randrange(5, 90))) for i, lang in enumerate(langs)], langs=langs)
    found = language.with_language(docs).select("lang", "language.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = table(spark, f"{scratch}/odd", odd_texts())
    names, model = language.fit(docs)
    rows = odd.select("text", language.detect(F.col("text").cast("binary"), names, model, spark).alias("r")).select("text", "r.*").collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in rows)
    assert {r.language.lang_pred for r in language.with_language(odd).collect()} == {"und"}


def test_without_labels_every_text_with_a_letter_stays(spark, scratch):
    docs = table(spark, scratch, odd_texts())
    kept = language.in_a_language(docs)
    assert kept.columns == docs.columns
    expected = [t for _, t in odd_texts() if any(c.isalpha() for c in t or "")]
    assert sorted(r.text for r in kept.collect()) == sorted(expected)


def test_a_toxic_word_anywhere_marks_a_text(spark, scratch):
    pick = random.Random(4)
    texts, labels = [], []
    for i in range(500):
        words = _prose(pick, "en", pick.randrange(5, 120)).split()
        if i % 3 == 0:  # made up for the test
            words.insert(pick.randrange(len(words)), pick.choice(["stupidhead", "loathsome"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs = table(spark, scratch, texts)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    found = toxicity.scores(model, [t.encode() for _, t in texts[400:]])
    assert np.mean((found >= 0.5) == [bool(y) for _, y in labels[400:]]) > 0.9
    odd = table(spark, f"{scratch}/odd", odd_texts()).select(toxicity.toxicity(F.col("text").cast("binary"), model, spark).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_only_wanted_languages_stay(spark, scratch):
    """Identifiers are null throughout, and a column has a dot in its name."""
    pick = random.Random(6)
    langs = ["en" if i % 2 else "fr" for i in range(400)]
    texts = [(None, _prose(pick, lang, 40)) for lang in langs]
    table(spark, scratch, texts, langs=langs).withColumn("a.b", F.lit(1)).write.parquet(f"{scratch}/dots")
    docs = spark.read.parquet(f"{scratch}/dots")
    kept = language.in_a_language(docs, languages=["fr"]).collect()
    assert len(kept) > 180 and np.mean([r.lang == "fr" for r in kept]) > 0.95
    assert language.in_a_language(docs, lowest_score=1.1).count() == 0
    assert language.in_a_language(docs).count() == 400
