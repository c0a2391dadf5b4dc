import hashlib
import re

from cabinlens.llm.infilling import for_infilling, infilling_documents, original_text
from tests.llm.frames import documents, prose


def expected(doc_id: int, text: str):
    """The same by plain string work: n, form, lengths of prefix and middle, output."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_string_work_and_restores_the_text(spark):
    odd = [None, "", "x", "<M> marked", "$1 \\2 <S <P", "a\n\nb\r\n", "ünï 𝒳𝒴 日本 \u0000 é", " " * 50, "<<S", "M>S>P>"]
    texts = [*odd, *(f"{t} {prose(k, 30)}." for k, t in enumerate(odd * 4)), *odd * 3]
    frame = documents(spark, texts).selectExpr("*", "1 as n", "'x' as output", "0 as begin")
    found = for_infilling(frame).withColumn("restored", original_text("output", "form")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == expected(row.doc_id, text)
        assert row.restored == text
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_long_texts_missing_ids_and_empty_tables(spark):
    long = prose(1, 400_000)
    rows = for_infilling(documents(spark, {3: long, 4: "é" * 1_000_000, None: "no id"})).collect()
    for row in rows:
        text = {3: long, 4: "é" * 1_000_000, None: "no id"}[row.doc_id]
        assert tuple(row)[1:] == (expected(row.doc_id, text) if row.doc_id else (3, "plain", None, None, text))
    assert for_infilling(documents(spark, [])).count() == 0


def test_registered_job_gives_digests(spark, tmp_path):
    texts = [prose(k, 40) for k in range(20)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in infilling_documents(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = expected(row.doc_id, texts[row.doc_id])
        digests = tuple(hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row.doc_id]))
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, *digests)
