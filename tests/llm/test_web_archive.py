"""Web archives: exact round trips of made-up pages, and a made-up foreign archive."""

import gzip

import pytest

from quire.llm.web_archive import captures, metadata_field, read_records, write_archives

LONG = "Ünchanged ".encode() * 20
TRAP = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0 tail\r\n\r\n"
PAGES = [(9, "http://a/", LONG), (3, "http://b/\r\nX: 1", LONG), (5, None, LONG), (3, "http://b/\r\nX: 1", LONG), (1, "c", b"short"), (2, "c", b"short"), (6, "d", TRAP * 40), (7, "e", b"\xff\x00\n"), (None, "f", LONG), (8, "g", None), (4, "h", b"")]


def test_pages_come_back_with_their_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "id long, url string, html binary, digest string")
    write_archives(pages.repartition(3), f"{tmp_path}/w", "id", "url", "html", file_pages=2)
    records = read_records(spark, f"{tmp_path}/w")
    assert records.where("not complete").count() == 0 and records.count() == 3 * len(PAGES)
    found = captures(records).withColumn("page", metadata_field("page-id").cast("long")).collect()
    first = {r["record_id"] for r in found if r["page"] == 3}
    expected = [(i, u and u.replace("\r\n", "%0D%0A"), b"" if (again := h == LONG and i != 3) else h or b"", "revisit" if again else "response") for i, u, h in PAGES]
    assert sorted(map(repr, expected)) == sorted(repr((r["page"], r["headers"].get("warc-target-uri"), bytes(r["payload"]), r["record_type"])) for r in found)
    assert all((r["headers"].get("warc-refers-to") in first) == (r["record_type"] == "revisit") for r in found)
    assert all(r["requests"][0]["payload"].startswith(b"GET ") for r in found)


def test_records_are_joined_whichever_names_the_other(spark, tmp_path):
    def record(kind, name, block, *headers):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id: {name}", *headers, f"Content-Length: {len(block)}", "", block, "", ""])

    text = record("warcinfo", "i", "software: none") + record("response", "a", "HTTP/1.1 200 OK\r\n\r\nbody", "WARC-Concurrent-To: q") + record("request", "q", "GET /", "WARC-Concurrent-To: a")
    text += record("metadata", "m", "k: v", "WARC-Concurrent-To: a") + record("metadata", "n", "k: w", "WARC-Concurrent-To: a") + record("request", "alone", "GET /") + record("response", "b", "no headers here", "WARC-Concurrent-To: z")
    cut = record("response", "c", "HTTP/1.1 200 OK\r\n\r\nwhole body")[:-12]
    # One compressed member for each record, as crawlers write them.
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(p.encode()) for p in (text, cut)))
    records = read_records(spark, f"{tmp_path}/x.warc.gz")
    assert [r["record_id"] for r in records.where("not complete").collect()] == ["c"]
    got = {r["record_id"]: (bytes(r["payload"]), [x["record_id"] for x in r["requests"] or []], [x["record_id"] for x in r["metadata"] or []]) for r in captures(records).collect()}
    assert got == {"a": (b"body", ["q"], ["m", "n"]), "b": (b"", [], []), "c": (b"wh", [], [])}


def test_no_pages_and_plain_files(spark, tmp_path):
    none = spark.createDataFrame([], "id long, url string, html string")
    write_archives(none, f"{tmp_path}/none", "id", "url", "html")
    assert captures(read_records(spark, f"{tmp_path}/none")).count() == 0
    (tmp_path / "plain.warc").write_text("WARC/1.0\r\n\r\n")
    with pytest.raises(Exception, match="not a gzip-compressed archive"):
        read_records(spark, f"{tmp_path}/plain.warc").collect()
