import pytest
from pyspark.sql import functions as F

from cabinlens.llm import passages
from cabinlens.llm.repeated_bytes import remove_repeated_bytes
from cabinlens.llm.repeated_passages import remove_repeated_passages
from tests.llm import test_repeated_bytes, test_repeated_passages
from tests.llm.frames import documents, prose


@pytest.mark.parametrize(
    ("remove", "expected", "length"),
    [(remove_repeated_bytes, test_repeated_bytes, 100), (remove_repeated_passages, test_repeated_passages, 20)],
)
def test_a_passage_of_many_documents_never_gathers_in_one_task(spark, monkeypatch, remove, expected, length):
    most, sizes, by_anchor = 300, [], passages.by_anchor

    def watched(rows, compare, schema):
        if "windows" in rows.columns:
            sizes.extend(r.size for r in rows.where("windows is not null").groupBy("anchor").agg(F.sum("count").alias("size")).collect())
        return by_anchor(rows, compare, schema)

    monkeypatch.setattr(passages, "CROWD", most, raising=False)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(passages, "by_anchor", watched)
    shared = prose(1, 40)
    texts = {3 * k: f"{prose(k + 10, 40)} {shared} {prose(k + 900, 40)}" for k in range(150)} | {1: shared, 2: shared, 4: prose(5, 60), 5: prose(5, 60)}
    assert expected.result(remove(documents(spark, texts), length)) == dict(expected.brute_force(texts, length))
    assert sizes and max(sizes) <= most
