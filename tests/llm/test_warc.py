import hashlib

import pytest

from airshed.llm.warc import BREAK, page_digests, read_records, write_archives

# Made-up pages; some quote archive records, as text that tries to pass for one.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = {
    1: "<p>one</p>" * 30, 2: "<p>one</p>" * 30, 3: "<p>one</p>" * 30, 4: "short", 5: "short", 6: None, 7: "",
    8: f"before\r\n\r\n{FAKE * 40}after", 9: f"\n{FAKE}\n\nWARC/1.1\r\n", 10: "ends in a break\r\n\r\n" * 9, 11: "x" * 70_000,
    12: f"{'é' * 4000}\r\n\r\n{FAKE * 2}", 13: "\r\nWARC/1.1", 14: f"before\r\n\r\n{FAKE * 40}after", 15: "﻿mark\r" * 20,
}


def expected(pages):
    rows = set()
    for i, html in pages.items():
        payload = (html or "").encode()
        first = min(j for j, other in pages.items() if (other or "") == (html or ""))
        again = len(payload) >= 100 and first != i
        rows.add((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    return rows


def table(spark, pages):
    rows = [(i, f"http://a.example/{i}/WARC/1.1\r\nX: y", html, "x") for i, html in pages.items()]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("split", ["1777b", "128m"])
def test_round_trip_at_any_split(spark, scratch_dir, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        write_archives(table(spark, PAGES).coalesce(2), f"{scratch_dir}/warc")
        records = read_records(spark, f"{scratch_dir}/warc").collect()
        found = page_digests(read_records(spark, f"{scratch_dir}/warc")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {tuple(r) for r in found} == expected(PAGES) and len(found) == len(PAGES)
    texts = {r.fields["warc-record-id"]: r.payload.decode() for r in records if r.fields["warc-type"] == "response"}
    assert texts == {f"<urn:x-page:{i}>": PAGES[i] or "" for i, *_, kind, _ in expected(PAGES) if kind == "response"}


def test_repeated_and_missing_ids(spark, scratch_dir):
    text = "the same page, made long enough to be stored only once. " * 3
    rows = [(None, None, text), (4, None, text), (4, None, text), (9, None, text), (None, None, None), (None, None, "z" * 100)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    found = page_digests(read_records(spark, f"{scratch_dir}/warc")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 4), (4, "response", 0), (4, "response", 0), (9, "revisit", 4)]


def test_no_pages(spark, scratch_dir):
    write_archives(table(spark, PAGES).where("false"), f"{scratch_dir}/warc")
    assert read_records(spark, f"{scratch_dir}/warc").collect() == []


def test_damaged_archives_are_refused(spark, scratch_dir):
    write_archives(table(spark, {1: "a page", 2: "another"}).coalesce(1), f"{scratch_dir}/warc")
    text = "".join(r.value + "\n" for r in spark.read.text(f"{scratch_dir}/warc").collect())
    cut = text.replace("Content-Length: 1", "Content-Length: 2")
    spark.createDataFrame([(cut,)], "value string").write.text(f"{scratch_dir}/cut")
    with pytest.raises(ValueError, match="damaged"):
        read_records(spark, f"{scratch_dir}/cut")
    assert BREAK.endswith(b"\r\n")
