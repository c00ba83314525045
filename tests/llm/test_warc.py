import base64
import hashlib

from gigloom.llm import warc


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: copies, null and empty payloads, awkward addresses, a long page, a repeated row.
    rows = [(5, "http://a/ b\r\n", "<p>ü</p>"), (3, None, "<p>ü</p>"), (9, "http://c", None), (8, "http://d", ""),
            (1, "http://e", "x: y\r\n\r\n" * 9), (7, "http://f", "long " * 600_000), (7, "http://f", "long " * 600_000),
            (None, "http://g", "<p>ü</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS size")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    last = (1 << 63) - 1
    rows = [(last if page is None else page, (html or "").encode()) for page, _, html in rows]
    first = {}
    for page, body in rows:
        first[body] = min(page, first.get(body, page))
    want = [(page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
             "revisit" if first[body] < page else "response", first[body] if first[body] < page else None) for page, body in rows]
    got = [tuple(r) for r in warc.archived_pages_report(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_record_is_read_from_its_frame(spark, tmp_path):
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "repeat(string(id), 9000) html")
    warc.write_bundles(pages, str(tmp_path / "out"))
    for row in spark.read.parquet(str(tmp_path / "out")).collect():
        k = len(row.record_ids) // 2
        record = warc.read_record(row.archive, row.frames[k], row.offsets[k], row.lengths[k])
        assert record["payload"].decode() == str(row.record_ids[k]) * 9000


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages_report(spark, str(tmp_path)).count() == 0
