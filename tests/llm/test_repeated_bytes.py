from collections import Counter

from cabinlens.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.frames import documents, prose


def brute_force(texts, length):
    data = {k: (text or "").encode() for k, text in texts.items()}
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield k, (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))


def result(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect()}


def test_equals_every_string_compared(spark):
    passage, line = prose(1, 60), "the same line again\n"
    texts = [prose(k, 50) + passage[k : 200 + 3 * k] + prose(k + 99, 30) for k in range(30)]
    texts += [passage, passage, line * 20, "a" * 300, "é" * 150, "short", "", None, passage[:100], passage[:99]]
    texts = {5 * k: text for k, text in enumerate(texts)}
    for length in (100, 37):
        assert result(remove_repeated_bytes(documents(spark, texts), length)) == dict(brute_force(texts, length))


def test_empty_table_missing_and_repeated_ids(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
    text = prose(4, 60)
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "")], "doc_id long, text string")
    assert result(remove_repeated_bytes(frame)) == {1: (len(text), 0, 0, text.encode()), 2: (0, 0, 0, b"")}
