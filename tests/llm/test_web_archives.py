"""Archives read back, with the odd rows that pages have."""

import hashlib
import io
import zipfile

import pytest

from eddy.llm import web_archives
from eddy.llm.web_archives import read_packages, record_ranges, stored_members, with_revisits, write_packages

PAGES = "page_id long, url string, html string"


def archive(spark, rows, folder):
    return write_packages(with_revisits(spark.createDataFrame(rows, PAGES).repartition(2)), folder)


@pytest.mark.parametrize("package_bytes", [1, 500, 1 << 28])
def test_round_trip(spark, scratch, monkeypatch, package_bytes):
    monkeypatch.setattr(web_archives, "PACKAGE_BYTES", package_bytes)
    long, other = "<p>é</p>" * 40, "x" * 100
    # Made-up pages: line ends that look like record borders, a URL with a line end, copies, short copies.
    rows = [(5, "http://a/", long), (2, "http://a/ b\r\nWARC-Type: x", long), (9, None, long), (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short"),
            (8, "http://b/", "\r\n\r\nWARC/1.1\r\n\r\n" * 20), (10, "v", other), (11, "v", other[:-1]), (12, "v", other[:-1]), (None, "n", other)]
    got = {r.page_id: r for r in read_packages(archive(spark, rows, scratch)).collect()}
    assert len(got) == len(rows) and all(r.intact for r in got.values())
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row, first = got[page_id], {long: 2, other: 10}.get(html, page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload == (payload if first == page_id else None)


def test_empty_table(spark, scratch):
    assert read_packages(archive(spark, [], scratch)).count() == 0


@pytest.mark.parametrize("limit", [10, 1 << 31])
def test_directory_with_wide_numbers(monkeypatch, limit):
    # Above its limit, the standard library writes ZIP64 records.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("first", b"b" * 99)
        package.writestr("ä", b"")
        package.comment = b"PK"
    members = stored_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[m.start:m.start + m.size] for n, m in members.items()} == {"first": b"b" * 99, "ä": b""}


def test_not_a_package(tmp_path):
    path = tmp_path / "plain"
    path.write_bytes(b"no archive")
    with pytest.raises(ValueError, match="not a ZIP file"):
        list(record_ranges(str(path)))
