import hashlib

import pytest

from tessera.llm.legacy_archives import read_arc, read_warc, write_warc

BODY = b"\xff\x00 caf\xe9 WARC/1.0\r\n\r\n" * 60  # made-up bytes that are no valid text


def arc(version, records):
    about = f"{version} 0 made\nURL and so on\n".encode()
    data = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
    for url, block in records:
        middle = "200 - - 17 x.arc " if version == 2 else ""
        data += f"{url} 10.0.0.1 20010203040506 text/html {middle}{len(block)}\n".encode() + block + b"\n"
    return data


def test_round_trip(spark, tmp_path):
    one = arc(1, [("http://a/", b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + BODY), ("http://b/", b"\n\nshort"), ("http://c/", b"")])
    two = arc(2, [("http://d/ e", BODY), ("http://f/", b"\n\nshort")])
    files = spark.createDataFrame([("one", one, 1), ("two", two, 1), ("none", None, 1), ("empty", b"", 1)], "path string, content binary, payload int")
    write_warc(read_arc(files), str(tmp_path / "w"))
    got = {r.url: r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert len(got) == 5 and {r.date for r in got.values()} == {"2001-02-03T04:05:06Z"}
    first, again = sorted((got["http://a/"], got["http://d/ e"]), key=lambda r: r.record_type)
    assert (first.record_type, again.record_type, again.refers_to) == ("response", "revisit", first.record_id)
    assert bytes(first.payload) == BODY and again.payload_bytes == len(BODY) and again.digest == hashlib.sha1(BODY).hexdigest()
    assert got["http://b/"].record_type == got["http://f/"].record_type == "response" and got["http://c/"].payload_bytes == 0
    write_warc(read_arc(files.limit(0)), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_reported(spark):
    with pytest.raises(Exception, match="no record header"):
        read_arc(spark.createDataFrame([("x", b"some text\nthat is no archive")], "path string, content binary")).collect()
