"""Archives written, looked up and read back; pages are made up for the tests."""

import base64
import gzip
import hashlib
import os

from tessera.llm import web_archive as wa


def expected(rows, least=0):
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        first = min(same, default=None)
        revisit = first is not None and first != page and len(data) >= least
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "BLOCK_LINES", 7)
    rows = [(i, f"http://{'abc'[i % 3]}.Example.org/{i % 11}?q= é\t{i % 2}", f"<p>\r\n\r\nWARC/1.1 é {i % 40}</p>" * (i % 5)) for i in range(90)]
    rows += [(200, None, None), (201, "", ""), (201, "", ""), (None, "http://x/", "<p>"), (202, "http://x/", "<p>"), (203, "x", "a" * 300_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    for least in (0, 20):
        folder = f"file://{tmp_path}/{least}"
        captures = wa.write_archives(df, folder, least)
        got = wa.read_captures(wa.look_up(wa.build_index(captures), df), folder).collect()
        assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=repr) == expected(rows, least)
        assert {r.page_id: bytes(r.payload).decode() for r in got if r.record_type == "response" and r.page_id == 3} == {3: rows[3][2]}
    name = os.listdir(f"{tmp_path}/0")[0]
    with gzip.open(f"{tmp_path}/0/{name}") as f:
        assert f.readline() == b"WARC/1.1\r\n"
    one = wa.look_up(wa.build_index(captures), df.filter("page_id = 5")).collect()
    assert {r.page_id for r in one} == {i for i in range(90) if rows[i][1].lower() == rows[5][1].lower()}


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/none"
    assert wa.read_captures(wa.look_up(wa.build_index(wa.write_archives(df, folder)), df), folder).count() == 0


def test_keys():
    assert wa.capture_key("https://WWW.Example.org/A?b") == "org,example,www)/A?b" and wa.capture_key(None) == ""


def test_addresses_of_object_stores(monkeypatch):
    class Known:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(wa, "FileSystem", Known)
    assert [wa.open_folder(f"{kind}://b/s3a://c") for kind in ("s3a", "s3n", "s3", "gs")] == ["s3://b/s3a://c"] * 3 + ["gs://b/s3a://c"]
