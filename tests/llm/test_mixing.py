import pytest

from cabinlens.llm.mixing import Mixture, targets
from tests.llm.frames import documents, prose, words


def shared_out(sizes, most=3):
    """Weights shared and capped again and again, as a plain loop."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, total, full = {s: k % 3 + 1 for k, s in enumerate(order)}, sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        share = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        above = {s for s in order if s not in full and share[s] >= most * sizes[s]}
        if not above:
            return share
        full |= above


def test_targets_equal_a_loop(spark):
    sizes = {"a": 10, "b": 5000, "é": 7, "Z": 900, None: 40, "c": 0, "d": 60}
    found = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(shared_out(sizes))


def test_taken_words_meet_targets_and_limits(spark):
    texts = [prose(k, 20 + 37 * k % 900) for k in range(300)] + ["", None, " \n"]
    sources = ["big" if k % 3 else [None, "x", "y", "small"][k // 3 % 4] for k in range(303)]
    frame = documents(spark, texts, sources)
    mixture = Mixture(frame, block=16)
    rows = mixture.taken().collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(words(text)) for k, text in enumerate(texts)}
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for source in set(sources):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02, abs=16)
    assert sorted(map(tuple, Mixture(frame, block=16).taken().collect())) == sorted(map(tuple, rows))
    pieces = mixture.texts(frame).collect()
    for row in rows:
        assert sum(len(words(p.text)) for p in pieces if p.doc_id == row.doc_id) == row.taken
    assert all(p.text in texts[p.doc_id] for p in pieces)


def test_empty_tables(spark):
    assert Mixture(documents(spark, [])).taken().count() == 0
    assert [r.taken for r in Mixture(documents(spark, ["", None])).taken().collect()] == [0, 0]
