"""The archive returns every record; revisit rules against a plain count; damage is noticed."""

import hashlib

import pytest

from trafficpulse.llm.warc_store import read_archive, write_archive


def test_round_trip(spark, tmp_folder):
    big, other = "é<p>" * 300, "x" * 1000
    rows = [(1, "http://a/1", big), (7, "http://a/7", big), (3, None, big), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (8, "u", ""), (9, "line\r\nWARC-Type: revisit", other), (10, "u", "x" * 999), (11, "u", "x" * 999),
            (None, "no id", big), (12, "again", other), (12, "again", other), (13, "long", "y\r\n\r\n" * 200_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, payload int")
    write_archive(pages, f"{tmp_folder}/archive")
    got = read_archive(spark, f"{tmp_folder}/archive").collect()
    assert len(got) == len(rows)
    html = {(i, u and u.replace("\r\n", " ")): (h or "").encode() for i, u, h in rows}
    newest = {}
    for i, _, h in rows:
        if i is not None and len((h or "").encode()) >= 1000:
            newest[h.encode()] = max(i, newest.get(h.encode(), i))
    for r in got:
        payload = html[r.page_id, r.url]
        refers = newest.get(payload) if r.page_id is not None and newest.get(payload, r.page_id) > r.page_id else None
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        stated = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert body == (b"" if refers else payload) + b"\r\n\r\n" and stated == len(body) - 4
    stored = spark.read.parquet(f"{tmp_folder}/archive/payloads")
    assert stored.count() == len({h or "" for _, _, h in rows})


def test_damage_fails_the_read(spark, tmp_folder):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id bigint, url string, html string")
    write_archive(pages, f"{tmp_folder}/a")
    spark.createDataFrame([(hashlib.sha256(b"text").hexdigest(), b"texT")], "address string, payload binary").write.mode(
        "overwrite").parquet(f"{tmp_folder}/a/payloads")
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, f"{tmp_folder}/a").select("payload_digest").collect()


def test_empty_table(spark, tmp_folder):
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_folder}/a")
    assert read_archive(spark, f"{tmp_folder}/a").collect() == []
