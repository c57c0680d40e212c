import gzip
import hashlib

import pytest

from cellwatch.llm.web_archives import arc_records, as_warc, payload_report, read_arc, read_warc, warc_records, write_archives

KEY = "try_cast(regexp_extract(cast(http_header as string), 'X-Id: ([0-9]+)', 1) as long)"


def arc(records, version=1):
    """A made-up ARC archive of the given version."""
    names = {1: b"URL IP-address Archive-date Content-type Archive-length",
             2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = b"%d 0 example\n%s\n\n" % (version, names[version])
    more = b"" if version == 1 else b" 200 - - 0 a.arc"
    data = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (more, len(about), about)
    for url, date, body in records:
        data += b"%s 10.0.0.1 %s text/html%s %d\n%s\n" % (url, date, more, len(body), body)
    return data


def page(number, html):
    return b"http://a/%d x" % number, b"20020304050607", b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n" % number + html


@pytest.mark.parametrize("version", [1, 2])
def test_declared_lengths_decide(version):
    trap = b"http://b 1.1.1.1 20020101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"
    data = arc([(b"http://a", b"20020304050607", trap), (b"dns:a", b"bad", b"")], version)
    for content in (data, gzip.compress(data), b"".join(gzip.compress(data[i:i + 50]) for i in range(0, len(data), 50))):
        got = list(arc_records(content))
        assert [(f["url"], body, cut) for f, body, cut in got[1:]] == [("http://a", trap, False), ("dns:a", b"", False)]
    assert list(arc_records(arc([(b"u", b"d", b"12345")], version)[:-3]))[-1][1:] == (b"123", True)


def test_broken_archives_are_refused():
    for data in (b"no archive at all\n", b"http://a 1.1.1.1 20020101000000 text/html 1\nx"):
        with pytest.raises(ValueError):
            list(arc_records(data))
    with pytest.raises(ValueError):
        list(warc_records(b"HTTP/1.1 200 OK\r\n\r\n"))


def test_round_trip(spark, tmp_path):
    long, other = b"<p>" + b"long " * 30 + b"\xff\x00\r\n\r\nWARC/1.1\r\n", b"\xc3\xa9" * 60
    payloads = {5: long, 3: long, 9: long, 4: b"short", 6: b"short", 7: b"", 8: other}
    (tmp_path / "arc").mkdir()
    for name, keys, version in (("a", (5, 4, 6), 1), ("b", (3, 9, 7, 8), 2)):
        (tmp_path / "arc" / name).write_bytes(gzip.compress(arc([page(k, payloads[k]) for k in keys], version)))
    (tmp_path / "arc" / "c").write_bytes(arc([(b"dns:a", b"19990101000000", long)]))
    write_archives(as_warc(read_arc(spark, f"{tmp_path}/arc"), KEY), f"{tmp_path}/warc")
    records = read_warc(spark, f"{tmp_path}/warc")
    got = {r.key: tuple(r)[1:] for r in payload_report(records, KEY).collect()}
    assert got == {None: (len(long), hashlib.sha256(long).hexdigest(), "resource", None)} | {
        key: (len(body), hashlib.sha256(body).hexdigest(), "revisit" if key in (5, 9) else "response",
              3 if key in (5, 9) else None) for key, body in payloads.items()}
    rows = records.collect()
    assert len({r.id for r in rows}) == len(rows) == 8
    assert {r.date for r in rows} == {"2002-03-04T05:06:07Z", "1999-01-01T00:00:00Z"}
    assert all(r.digest == "sha256:" + got[int(r.url[9:-2]) if r.url != "dns:a" else None][1] for r in rows)
