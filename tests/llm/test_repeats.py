import random

import pytest
from odd_documents import odd_texts, table

from martlens.llm import repeats


def _expected(texts):
    """Bytes left, number removed and stretches, by looking up every 100-byte string. `texts` are in order."""
    seen, rows = set(), []
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        rows.append((i, len(data), sum(gone), sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False)), kept))
    return rows


def _passages(seed):
    """Texts that share passages of many lengths, cut and changed in many places."""
    pick = random.Random(seed)
    letters = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared = [letters(n) for n in (99, 100, 101, 150, 400)]
    texts = []
    for _ in range(60):
        text = ""
        for _ in range(pick.randrange(6)):
            own = pick.choice(shared)
            cut = own[pick.randrange(60) :] if pick.random() < 0.5 else own[: len(own) - pick.randrange(60)]
            text += letters(pick.choice([0, 1, 30, 200])) + cut
        texts.append(text)
    return texts + [shared[4] * 5, "ab" * 300, "ab" * 90]


@pytest.mark.parametrize(("seed", "piece", "per_part", "frequent"), [(1, 1 << 25, 50_000, 5000), (2, 3000, 7, 0), (3, 20_000, 40, 8)])
def test_every_repeat_is_removed(spark, scratch, monkeypatch, seed, piece, per_part, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "STRINGS_PER_PART", per_part)
    texts = list(enumerate(_passages(seed)))
    pick = random.Random(seed)
    mixed = pick.sample(texts, len(texts))
    rows = repeats.without_repeats(table(spark, scratch, mixed), run_bytes=piece).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in rows) == _expected(texts)


def test_odd_rows(spark, scratch):
    texts = [(i, t) for i, t in odd_texts() if i is not None and (i != 3 or t != odd_texts()[-2][1])]
    texts = sorted(dict(texts).items())
    rows = repeats.without_repeats(table(spark, scratch, texts)).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in rows) == _expected(texts)
    same = repeats.without_repeats(table(spark, f"{scratch}/same", [(None, "x" * 120), (7, "x" * 120), (7, "x" * 120)])).collect()
    assert sorted((r.doc_id or 99, r.n_removed, len(r.kept)) for r in same) == [(7, 119, 1), (7, 120, 0), (99, 120, 0)]
    assert repeats.without_repeats(table(spark, f"{scratch}/none", [])).count() == 0


def test_merging_runs_gives_sorted_order_and_prefixes():
    pick = random.Random(9)
    for n_runs in (1, 2, 3, 5, 8):
        runs, everything = [], []
        for _ in range(n_runs):
            own = sorted({bytes(pick.choice(b"ab") for _ in range(pick.randrange(1, 9))) for _ in range(pick.randrange(12))})
            run = repeats.Run()
            for string in own:
                run.add(string, (0, 0, 0))
            everything += own
            runs.append(repeats.Run.unpacked(run.packed()) if own else run)
        found = list(repeats.merged(runs))
        assert [s for s, _, _ in found] == sorted(everything)
        for (a, _, _), (b, shared, _) in zip(found, found[1:], strict=False):
            assert shared == repeats.common_prefix(a, b, 0)
