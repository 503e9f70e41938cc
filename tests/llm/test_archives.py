from quotewise.llm import warc
from quotewise.session import fresh_folder

# Payloads that look like the blank lines between records, repeated and missing ones.
PAGES = [
    (1, "a\nb", "x\r\n"),
    (2, None, "\r\n\r\n"),
    (3, "u", "x\r\n"),
    (4, "u", "a\r\n\r\n\r\nb\r\n\r\n"),
    (5, "u", None),
    (None, "u", ""),
    (6, "u", "é" * 100_000 + "\r"),
    (7, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello"),
    (7, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello"),
]


def test_archives_round_trip(spark):
    path = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(PAGES)
    responses = {r.page_id: bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    assert responses == {i: h or "" for i, _, h in PAGES if i not in (1, None)}
    assert all(r.intact for r in rows if r.record_type == "response")
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(1, 3), (None, 5)}
    assert {r.url for r in rows} == {"a%0Ab", "u", None}


def test_small_payloads_are_kept_by_every_page(spark):
    path = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, min_payload_bytes=4)
    assert {r.record_type for r in warc.read_archives(spark, path).collect()} == {"response"}


def test_no_pages(spark):
    path = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
