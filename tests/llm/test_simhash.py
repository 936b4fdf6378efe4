import random
import re

import numpy as np
import xxhash
from odd_documents import odd_texts, table

from martlens.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(prints, max_bits):
    """Class number of each fingerprint, by comparing every pair."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_documents_match_a_plain_comparison(spark, scratch):
    texts = [(i if i is not None else 900 + n, t) for n, (i, t) in enumerate(odd_texts())]
    found = simhash.near_duplicates(table(spark, scratch, texts)).collect()
    prints = [_fingerprint(t) for _, t in texts]
    root = _smallest_reachable(prints, 4)
    smallest = {r: min(i for (i, _), own in zip(texts, root, strict=True) if own == r) for r in root}
    expected = sorted((i, f"{p:016x}", smallest[r]) for (i, _), p, r in zip(texts, prints, root, strict=True))
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert sum(r.kept for r in found) == len(smallest)


def test_close_and_chained_fingerprints_are_linked(spark):
    pick = random.Random(7)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        changed = pick.choice(prints)
        for bit in pick.sample(range(64), pick.randrange(1, 7)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = list(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "fp long")
    classes = {r.node: r.component for r in simhash.connected_components(simhash.near_links(rows, 4)).collect()}
    root = _smallest_reachable(prints, 4)
    pairs = {(r, classes.get(p, p)) for r, p in zip(root, signed, strict=True)}
    assert len(pairs) == len(set(root)) == len({c for _, c in pairs})


def test_one_row_of_each_group_stays(spark, scratch):
    docs = table(spark, scratch, [(None, None), (5, ""), (2, "..."), (2, "..."), (7, "one two three four five")])
    kept = simhash.without_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]
    assert kept.columns == docs.columns
    assert simhash.without_near_copies(table(spark, f"{scratch}/none", [])).count() == 0
