import pyarrow as pa

from martlens.llm.text import few_texts


def test_few_texts_become_python_objects_at_a_time():
    texts = ["a", None, "é", "", "b"]
    expected = [[b"a", b""], ["é".encode(), b""], [b"b"]]
    assert list(few_texts(pa.array(texts), 2)) == expected
    assert list(few_texts(pa.chunked_array([texts[:3], texts[3:]]), 2)) == expected
    assert max(map(len, few_texts(pa.array(["x"] * 1000)))) < 1000
    assert list(few_texts(pa.array([], pa.string()))) == []
