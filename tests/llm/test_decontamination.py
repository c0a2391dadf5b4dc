import random
from collections import Counter

import pytest

from cabinlens.llm.decontamination import contaminated, drop_contaminated
from tests.llm.frames import documents, lower, prose, words

ITEM = prose(1, 60)


def test_exact_and_changed_items_are_found_and_clean_documents_left(spark):
    changed = ITEM.split()
    changed[30] = "other"
    half = " ".join(ITEM.split()[:30])
    texts = {
        1: f"{prose(2, 500)}\n{ITEM.upper()} {prose(3, 400)}",
        2: " ".join(changed),
        3: prose(4, 3000),
        4: half + " " + prose(5, 100),
        5: None,
        6: "",
        7: ITEM,
        8: "one two three",
        9: f"x {ITEM} y {ITEM}",
    }
    items = spark.createDataFrame([(10, ITEM), (11, prose(9, 40)), (12, None), (13, ""), (14, "one two"), (None, prose(10, 30))], "item_id long, text string")
    frame = documents(spark, texts).selectExpr("*", "0 as item_id")
    found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in contaminated(frame, items).collect()}
    assert found.keys() == {(1, 10), (2, 10), (7, 10), (9, 10)}
    assert found[1, 10] == (500, 1.0) and found[9, 10] == (1, 1.0) and 0.8 <= found[2, 10][1] < 1
    kept = drop_contaminated(frame, items)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 8}


def test_rows_without_or_with_repeated_ids_are_judged_by_their_text(spark):
    rows = [(None, ITEM), (None, "clean"), (1, ITEM), (1, "clean too"), (None, None)]
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "clean too"), (None, "clean"), (None, None)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(documents(spark, [ITEM]), none).count() == 0
    assert contaminated(documents(spark, []), none).count() == 0


def shingles(sequence) -> Counter:
    return Counter(zip(*[sequence[k:] for k in range(5)]))


def test_same_as_comparing_every_window_with_every_item(spark):
    draw = random.Random(5)
    # More items of one length than an index holds, and one whose length needs wider sums.
    items = {k: prose(100 + k, draw.choice([15, 15, 15, 30, 59])) for k in range(40)} | {40: prose(900, 300), 41: "a b a b a b a b a b a b"}
    texts = ["", "a b a b a b a b a b a"]
    for text in items.values():
        # Changed copies, made up for the test.
        for _ in range(4):
            changed = text.split()
            for _ in range(draw.randrange(3)):
                place = draw.randrange(len(changed))
                changed[place : place + draw.randrange(3)] = [f"n{draw.randrange(99)}"] * draw.randrange(3)
            around = [prose(draw.randrange(10**6), draw.choice([0, 3, 80])) for _ in range(2)]
            texts.append(f"{around[0]}\n{' '.join(changed)}\t{around[1]}")
    wanted = {}
    for doc, text in enumerate(texts):
        sequence = words(lower(text))
        for item, other in items.items():
            goal, size = shingles(words(other)), len(words(other))
            for start in range(max(1, len(sequence) - size + 1)):
                window = shingles(sequence[start : start + size])
                alike = (window & goal).total() / (window | goal).total()
                if alike >= max(0.8, wanted.get((doc, item), (0, 0.0))[1] + 1e-12):
                    wanted[doc, item] = (start, alike)
    rows = contaminated(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id): (r.first_word, pytest.approx(r.similarity)) for r in rows}
    assert len(wanted) > 80 and found == wanted
