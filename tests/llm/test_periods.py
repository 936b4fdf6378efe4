import hashlib
import random
import re
import time

from odd_documents import odd_texts, table

from martlens.llm import periods


def _runs(words, shortest=periods.SHORTEST_RUN):
    """(start, length, period) of all runs, by comparing the text with itself at every distance."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i - start >= lag and i - start + lag >= shortest:
                found.setdefault((start, i - start + lag), lag)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def _report(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = _runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2], digest(lines), digest(kept)


def _repeating(pick):
    """Words that repeat at several levels."""
    words, size = [pick.choice("ab") for _ in range(pick.randrange(1, 4))], pick.randrange(20, 700)
    while len(words) < size:
        case = pick.randrange(4)
        if case < 2:
            words = words * pick.randrange(1, 5)
        elif case == 2:
            words = words + [pick.choice("abc") for _ in range(pick.randrange(1, 30))]
        else:
            words = words[pick.randrange(len(words)) :] + words + [pick.choice("ab")]
    return words[:size]


def test_runs_match_a_comparison_at_every_distance():
    pick = random.Random(3)
    for _ in range(25):
        texts = [_repeating(pick) for _ in range(8)]
        texts += [[pick.choice("abcd") for _ in range(pick.randrange(200))] for _ in range(4)]
        found = periods.texts_runs([" ".join(words).encode() for words in texts])
        for words, (runs, _) in zip(texts, found, strict=True):
            assert [(r["start"], r["length"], r["period"]) for r in runs] == _runs(words)


def test_reports_of_odd_documents(spark, scratch):
    pick = random.Random(4)
    texts = [(i, t) for i, t in odd_texts() if len(t or "") < 50_000]
    texts += [(100 + i, "\n".join(_repeating(pick))) for i in range(20)]
    found = [tuple(row) for row in periods.run_report(table(spark, scratch, texts)).collect()]
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(found, key=key) == sorted(((i, *_report(t)) for i, t in texts), key=key)


def test_a_very_long_text_of_one_word_or_two_takes_little_time():
    started = time.monotonic()
    same, two = periods.texts_runs([b"no " * 200_000, b"a b " * 50_000 + b"b a " * 50_000])
    assert same == ([{"start": 0, "length": 200_000, "period": 1}], b"no")
    assert {"start": 0, "length": 100_000, "period": 2} in two[0]
    assert time.monotonic() - started < 60


def test_empty_table(spark, scratch):
    assert periods.run_report(table(spark, scratch, [])).count() == 0
