import hashlib
import re
from collections import defaultdict

from odd_documents import odd_texts, table

from martlens.llm import exact_dedup


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_groups_match_a_plain_comparison(spark, scratch):
    texts = odd_texts()
    found = exact_dedup.exact_duplicates(table(spark, scratch, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[_plain(t)].append((-len(t or ""), i is None, i or 0, i))
    expected = []
    for i, t in texts:
        own = groups[_plain(t)]
        expected.append((i, min(own)[3], len(own), hashlib.sha256(_plain(t).encode()).hexdigest()))
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(groups)


def test_kept_rows_have_all_their_columns(spark, scratch):
    docs = table(spark, scratch, odd_texts())
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({_plain(t) for _, t in odd_texts()})


def test_short_digests_are_widened_until_no_two_chunks_share_one(spark, scratch):
    docs = table(spark, scratch, [(i, f"text {i}") for i in range(900)])
    assert exact_dedup.verified_digest_size(docs, digest_bytes=1) > 1
    assert exact_dedup.exact_duplicates(docs, digest_bytes=1).where("kept").count() == 900


def test_chunks_are_cut_by_content():
    data = bytes(range(256)) * 3000
    ends, moved = exact_dedup.chunk_ends([data, b"new" + data, b""])[:2]
    assert ends[-1] == len(data)
    assert all(b - a <= exact_dedup.LONGEST_CHUNK for a, b in zip([0, *ends], ends, strict=False))
    assert exact_dedup.chunk_ends([b""]) == [[]]
    assert moved[-1] == len(data) + 3


def test_empty_table(spark, scratch):
    docs = table(spark, scratch, [])
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert exact_dedup.without_exact_copies(docs).count() == 0
