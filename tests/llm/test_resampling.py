import hashlib
import math
import re
import zlib
from collections import Counter

from cabinlens.llm.resampling import resample, resampled_documents
from tests.llm.frames import documents, lower, prose


def runs(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return len(found), [zlib.crc32(r.encode()) % 10_000 for r in (*found, *map(" ".join, zip(found, found[1:])))]


def expected(texts: dict, target: list) -> dict:
    """Weights, scores and ranks by plain counting: doc_id -> (n_features, weight, score, rank)."""
    s = Counter(b for t in texts.values() for b in runs(t)[1])
    t = Counter(b for x in target for b in runs(x)[1])
    everything, wanted = s.total() + 10_000, t.total() + 10_000
    result, able = {}, []
    for doc_id, text in texts.items():
        words, buckets = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * everything / ((s[b] + 1) * wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result[doc_id] = (len(buckets), weight, score, None)
        able += [(-score, doc_id)] if words >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        result[doc_id] = (*result[doc_id][:3], rank)
    return result


def test_equals_plain_counting(spark, tmp_path):
    line = prose(99, 15)
    texts = {k: f"{prose(k, 10 + k)}\n{line}\nÜber-Alles {prose(k % 7, 12)}\n\n{line}" for k in range(60)}
    texts |= {60: None, 61: "", 62: "\n\n", 63: "one", 64: prose(1, 19), 65: prose(1, 20), 66: "é" * 500 + " x " + "y" * 70, 67: texts[3], 68: texts[3]}
    target = [prose(3, 50), "", None, f"{line}\n{line}", "Alles über w1"]
    documents(spark, texts).selectExpr("*", "1L as score", "2 as times").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = resampled_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(texts, target)


def test_missing_ids_repeated_ids_and_empty_tables(spark):
    target = documents(spark, [prose(1, 30)])
    rows = [(1, prose(1, 30)), (1, prose(2, 30)), (None, prose(3, 30)), (4, prose(4, 30)), (4, prose(4, 30))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(frame, target, percent=50).collect()
    assert len(found) == 5 and sorted(r.rank for r in found if r.rank) == [1, 2]
    assert [(r.score, r.rank) for r in found if r.doc_id is None] == [(None, None)]
    assert resample(frame.limit(0), target).count() == 0
    assert {r.weight for r in resample(frame, target.limit(0)).collect()} != {0}
