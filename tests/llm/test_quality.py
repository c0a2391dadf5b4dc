import numpy as np

from cabinlens.llm.quality import LineField, drop_low_quality, fit_quality, score_quality
from tests.llm.frames import documents, prose


def good(seed):
    return "\n".join(prose(seed * 10 + k, 12).capitalize() + "." for k in range(3 + seed % 5))


def bad(seed):
    return "\n".join([" | ".join(prose(seed, 6).upper().split()) + " ###"] * (2 + seed % 4))


def test_held_out_documents_are_told_apart(spark):
    texts = [good(k) if k % 3 else bad(k) for k in range(150)] + [None, "", "\n\n"]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(75)] + [(80, None), (999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(frame, fit_quality(frame, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in range(75, 150)]) > 0.95
    kept = drop_low_quality(frame.selectExpr("*", "1 as score"), labels)
    assert kept.columns[-1] == "score" and {r.doc_id for r in kept.collect()} == {k for k, s in scores.items() if s >= 0.5}


def test_rows_without_or_with_repeated_ids_are_judged_by_their_text(spark):
    frame = documents(spark, [good(k) if k % 3 else bad(k) for k in range(75)])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(75)], "doc_id long, quality int")
    # Rows made up for the test.
    odd = spark.createDataFrame([(k, text) for k in (None, 1000) for text in (good(200), bad(200))], "doc_id long, text string")
    kept = drop_low_quality(frame.unionByName(odd, allowMissingColumns=True), labels).where("doc_id is null or doc_id = 1000")
    assert {tuple(r) for r in kept.select("doc_id", "text").collect()} == {(None, good(200)), (1000, good(200))}


def test_no_labels_and_no_documents(spark):
    frame, labels = documents(spark, ["a", None]), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(frame, fit_quality(frame, labels)).collect()] == [0.5, 0.5]
    assert score_quality(documents(spark, []), LineField(np.zeros(37))).count() == 0


def test_marginals_equal_all_labellings():
    draw = np.random.default_rng(1)
    features, weights = draw.normal(size=(7, 3)), draw.normal(size=3)
    field = LineField(weights, 0.7)
    first = np.array([0, 4, 5, 7])
    found = field.marginals(features, first)
    for low, high in zip(first[:-1], first[1:]):
        total, on = 0.0, np.zeros(high - low)
        for bits in np.ndindex(*[2] * (high - low)):
            bits = np.array(bits)
            weight = np.exp((features[low:high] @ weights * bits).sum() + 0.7 * (bits[1:] == bits[:-1]).sum())
            total, on = total + weight, on + weight * bits
        assert np.allclose(found[low:high], on / total)
