"""Archives as other readers meet them: records found by offset, segments that are missing."""

from __future__ import annotations

import gzip
import pathlib
import zlib

from tripflow.llm import warc


def _members(content: bytes) -> dict[int, bytes]:
    """What each gzip member holds, by its offset."""
    found, at = {}, 0
    while at < len(content):
        member = zlib.decompressobj(31)
        found[at] = member.decompress(content[at:])
        at = len(content) - len(member.unused_data)
    return found


def test_every_record_is_found_by_its_offset(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", f"page {i} " * i * 40) for i in range(300)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    files = list(pathlib.Path(scratch, "warc").glob("[!._]*"))
    assert files and all(f.name.endswith(".warc.gz") for f in files)
    for file in files:
        records = _members(file.read_bytes())
        assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records.values())
        assert all(len(list(warc.parse_records(r))) == 1 for r in records.values())
    assert warc.read_archives(spark, f"{scratch}/warc").where("complete").count() == 300


def test_missing_segments_are_told(spark, scratch):
    payload = bytes(range(256)) * 600
    records = [list(warc.page_records(i, None, payload, warc.payload_digest(payload), None, "2025-01-01T00:00:00Z")) for i in range(5)]
    assert len(records[0]) > 3
    del records[1][0], records[2][1], records[3][-1]
    records[4].reverse()
    folder = pathlib.Path(scratch, "warc")
    folder.mkdir()
    for number in range(2):  # segments of a record lie in different files
        content = b"".join(warc.compressed(r) for own in records for r in own[number::2])
        (folder / f"{number}.warc.gz").write_bytes(content)
    rows = warc.read_archives(spark, str(folder)).collect()
    assert {r.record_id: r.complete for r in rows} == {f"<urn:page:{i}>": i in (0, 4) for i in range(5)}
    assert all(warc.unchunked(r.block.partition(b"\r\n\r\n")[2]) == payload for r in rows if r.complete)


def test_records_beyond_the_length_field_still_end_in_zero():
    member = warc.compressed(b"x" * (17 << 20))
    assert member[-1] == 0 and len(gzip.decompress(member)) == (17 << 20) + 4
