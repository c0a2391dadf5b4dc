from cabinlens.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages
from tests.llm.frames import documents, prose, words


def brute_force(texts, length):
    found = {k: words(text) for k, text in texts.items()}
    first = {}
    for k in sorted(found):
        for i in range(len(found[k]) - length + 1):
            first.setdefault(tuple(found[k][i : i + length]), k)
    for k, own in found.items():
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < k:
                gone[i : i + length] = [True] * length
        yield k, (len(own), sum(gone), [w for w, g in zip(own, gone) if not g])


def result(frame):
    return {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in frame.collect()}


def test_equals_every_passage_compared(spark):
    passage = prose(1, 90)
    shared = passage.split()
    texts = [f"{prose(k, 30)}\n{' '.join(shared[k : 62 + 2 * k])}\t{prose(k + 99, 20)} " for k in range(25)]
    texts += [passage, passage.upper(), passage, "again " * 130, "again " * 51, "é " * 60, "é " * 50, "short", " \n", "", None, *texts[:3]]
    texts = {400 - 3 * k: text for k, text in enumerate(texts)}
    for length in (50, 12, 5):
        assert result(remove_repeated_passages(documents(spark, texts), length)) == dict(brute_force(texts, length))


def test_filter_keeps_layout_columns_and_clean_documents(spark):
    passage = prose(2, 60)
    frame = documents(spark, {1: f"a  b\n\n{passage}", 2: passage, 3: f"c  d\n\n{passage} e", 4: None, 5: ""}).selectExpr("*", "7 as n_removed", "8 as spans")
    kept = {r.doc_id: r for r in drop_repeated_passages(frame).collect()}
    assert {k: r.text for k, r in kept.items()} == {1: f"a  b\n\n{passage}", 3: "c  d\n\ne", 4: None, 5: ""}
    assert (kept[3].n_chars, kept[3].n_removed, kept[3].spans) == (7, 7, 8)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
