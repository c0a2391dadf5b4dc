import gzip

from cabinlens.llm.archives import page_of, payload_digest, ranges, read_records, record_id, write_archives

SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    pages = {1: "same", 2: "same", 3: None, 4: "", 5: "é\r\n\r\nWARC/1.1", 6: "x" * 300_000, 7: "same", -8: "low"}
    rows = [(k, f"http://a.example/{k}\n x" if k != 2 else None, html) for k, html in pages.items()]
    frame = spark.createDataFrame([*rows, rows[0], (None, "u", "same")], SCHEMA)
    index = write_archives(frame, str(tmp_path))
    found = {r.page_id: r for r in read_records(index, str(tmp_path)).collect()}
    assert found.keys() == pages.keys()
    refers = {1: 7, 2: 7, 3: 4}
    for k, html in pages.items():
        payload = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), payload_digest(payload))
        assert (found[k].record_type, found[k].refers_to) == (("revisit", refers[k]) if k in refers else ("response", None))
        assert found[k].html == (None if k in refers else html or "")
    chosen = read_records(index.where("page_id = 6"), str(tmp_path)).collect()
    assert [r.html for r in chosen] == [pages[6]]
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1") for f in tmp_path.glob("*.gz") if f.stat().st_size)


def test_small_payloads_are_all_stored(spark, tmp_path):
    index = write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab")], SCHEMA), str(tmp_path), least=3)
    assert {r.record_type for r in read_records(index, str(tmp_path)).collect()} == {"response"}


def test_empty_table(spark, tmp_path):
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path)), str(tmp_path)).count() == 0


def test_near_ranges_are_read_at_once():
    assert [r[:2] for r in ranges([(0, 10), (10, 5), (100, 5), (10_000_000, 5)])] == [(0, 105), (10_000_000, 10_000_005)]
    assert page_of(record_id(-5)) == -5
