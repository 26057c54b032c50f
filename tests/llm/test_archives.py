import hashlib

from rollcall.llm.archives import convert, read_arc

V1 = b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Archive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
# Made-up payloads: one holds the marks of both formats, one is not text.
TRICKY = b"a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\nhttp://x 1.1.1.1 1999 t 9\n" * 4
BINARY = bytes(range(256))


def archive(version: bytes, records: list[tuple[str, str, bytes]]) -> bytes:
    more = "200 - - 0 f " if version is V2 else ""
    out = b"filedesc://a 0.0.0.0 19960101 text/plain %d\n" % len(version) + version
    for url, date, body in records:
        out += f"\n{url} 1.2.3.4 {date} text/html {more}{len(body)}\n".encode() + body
    return out


def test_both_versions_convert_and_read_back(spark, scratch):
    http = b"HTTP/1.0 200 OK\nX: 1\n\n"
    one = archive(V1, [("http://a b/", "19970102030405", http + TRICKY), ("http://c/", "1998", BINARY), ("http://d/", "1999", b"")])
    two = archive(V2, [("http://e/", "19970102030404", http + TRICKY), ("http://f/", "2000", b"short"), ("http://g/", "2001", b"short")])
    archives = spark.createDataFrame([("one", one, 1), ("two", two, 2), ("none", b"", 3), ("null", None, 4)], "name string, content binary, offset int")
    assert read_arc(archives).count() == 6
    rows = {r.target_uri: r for r in convert(spark, archives, f"{scratch}/warc").collect()}
    assert len(rows) == 6
    for url, payload in (("http://a b/", TRICKY), ("http://c/", BINARY), ("http://d/", b""), ("http://e/", TRICKY), ("http://f/", b"short"), ("http://g/", b"short")):
        assert rows[url].payload_bytes == len(payload)
        assert rows[url].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {u for u, r in rows.items() if r.record_type == "revisit"} == {"http://a b/"}
    assert rows["http://a b/"].refers_to == rows["http://e/"].record_id
    assert rows["http://a b/"].date == "1997-01-02T03:04:05Z" and rows["http://c/"].date == "1998-01-01T00:00:00Z"


def test_no_archives(spark, scratch):
    assert convert(spark, spark.createDataFrame([], "name string, content binary"), f"{scratch}/warc").count() == 0
