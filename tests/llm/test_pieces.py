import random

import pytest
from odd_documents import odd_texts, table
from pyspark.sql import functions as F

from martlens.llm import pieces


def _small_vocabulary():
    words = ["▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "abc", "▁▁", "é"]
    return pieces.vocabulary([(256 + i, w, -1.0 - i * 0.37) for i, w in enumerate(words)], list(range(256)))


def _best_score(vocab, text):
    """Highest sum of scores over all ways to split `text`, characters without a piece at a fixed cost."""
    scores = {c: s for c, s in zip(vocab.contents[256:], vocab.scores[256:].tolist(), strict=True)}
    lost = float(vocab.scores.min()) - pieces.UNKNOWN_PENALTY
    best = {0: 0.0}
    for i in range(len(text)):
        for j in range(i + 1, len(text) + 1):
            score = scores.get(text[i:j].encode(), lost if j == i + 1 else None)
            if score is not None:
                best[j] = max(best.get(j, -1e9), best[i] + score)
    return best[len(text)]


def test_the_best_split_is_found():
    vocab, pick = _small_vocabulary(), random.Random(3)
    lost = float(vocab.scores.min()) - pieces.UNKNOWN_PENALTY
    for _ in range(300):
        text = "".join(pick.choice("aabbcc éx") for _ in range(pick.randrange(1, 14)))
        ids = memoryview(pieces.Encoder(vocab).encode([text.encode()])[0]).cast("i").tolist()
        assert b"".join(vocab.contents[i] for i in ids)[1:] == text.encode()
        got = sum(vocab.scores[i] for i in ids if i >= 256) + lost * text.count("x")
        assert got == pytest.approx(_best_score(vocab, " " + text))


def test_whole_texts_come_back(spark, scratch):
    texts = odd_texts() + [(200, "▁ marker"), (201, "  two  spaces "), (202, "\x00\x7f emoji 🙂")]
    found = pieces.with_pieces(table(spark, scratch, texts))
    rows = found.collect()
    assert len(rows) == len(texts) and all(r.n_pieces == len(r.piece_ids) for r in rows)
    assert all(r.round_trip for r in rows)
    back = found.select("doc_id", pieces.decode(F.col("piece_ids"), pieces.load_pieces(), spark).alias("text")).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, back), key=key) == sorted([(i, t or "") for i, t in texts], key=key)
