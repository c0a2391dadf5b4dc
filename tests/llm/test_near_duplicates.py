from itertools import combinations

import numpy as np

from cabinlens.llm.components import components
from cabinlens.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicates, signature
from tests.llm.frames import documents, lower, prose, words


def brute_force(texts, width, percent=80):
    sets = {}
    for k, text in texts.items():
        found = words(lower(text or ""))
        sets[k] = {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()
    group = {k: k for k in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def near_copies(seed, count):
    base = prose(seed, 120).split()
    for k in range(count):
        copy = list(base)
        for place in range(k % 9):
            copy[(place * 13 + k * 7) % 120] = f"new{k}x{place}"
        yield " ".join(copy)


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_equals_all_pairs_comparison(spark):
    texts = [*near_copies(1, 60), *near_copies(2, 30), "", None, " \t\n", "One", "one", "ONE two", "one two", "é É", *(prose(k, 40) for k in range(20))]
    texts = {7 * k + 3: text for k, text in enumerate(texts)}
    for width in (2, 5):
        assert result(near_duplicates(documents(spark, texts), width)) == brute_force(texts, width)


def test_empty_table_missing_and_repeated_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = [(1, "b b b"), (1, "a a a"), (1, "a a a"), (None, "a a a"), (2, "a a a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(frame, 2)) == {1: (1, 1, True), 2: (1, 1, False)}


def test_filter_keeps_columns_and_one_document_of_each_group(spark):
    frame = drop_near_duplicates(documents(spark, [*near_copies(3, 3), None, None]).selectExpr("*", "1 as component", "2 as kept"))
    assert frame.columns[-2:] == ["component", "kept"]
    assert {r.doc_id for r in frame.collect()} == {0, 3, 4}


def test_filter_keeps_one_row_of_a_repeated_id(spark):
    frame = documents(spark, [prose(1, 40), prose(2, 40)])
    again = frame.where("doc_id = 0").selectExpr("doc_id", "'zz ' || text as text", "lang", "source", "n_chars")
    kept = drop_near_duplicates(frame.unionAll(frame).unionAll(again))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, prose(1, 40)), (1, prose(2, 40))]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(k, 50) for k in range(1, 40)]
    found = components(spark.createDataFrame(chain + star + star, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(k, 100) for k in range(100, 161)} | {(k, 1) for k in [50, *range(1, 40)]}


def test_signatures_estimate_similarity_and_bounds_rise():
    values = np.random.default_rng(0).integers(0, 2**63, 1200).astype(np.uint64)
    equal = (signature(values[:1000]) == signature(values[200:])).mean()
    assert abs(equal - 800 / 1200) < 0.12
    assert list(least_matches(0.8, 1e-6)) == sorted(least_matches(0.8, 1e-6))
