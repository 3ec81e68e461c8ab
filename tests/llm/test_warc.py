import base64
import hashlib
import os

import pytest
from pyarrow import fs

from ledgerflow.llm.warc import read_archive, write_archive

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (9, "http://a.example/é x\r\nWARC-Type: x", "<p>same</p>"),
    (4, "http://b.example/", "<p>same</p>"),
    (5, None, None),
    (6, "", ""),
    (7, "http://c.example/", "é🙂\r\n\r\nWARC/1.1\r\n"),
    (8, "http://d.example/", "x" * 300_000),
    (None, "http://e.example/", "<p>same</p>"),
    (11, "http://f.example/", "twice"),
    (11, "http://f.example/", "twice"),
] + [(i, "http://hot.example/", "hot") for i in range(100, 160)]


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_records_come_back(spark, min_bytes):
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "'x' AS digest", "1 AS shard")
    rows = read_archive(*write_archive(pages, min_bytes=min_bytes, file_bytes=500, shard_pages=10)).collect()
    assert len(rows) == len(PAGES)
    texts = {}
    for page_id, _, html in PAGES:
        texts.setdefault(page_id, html or "")
    revisits = 0
    for row in rows:
        payload = texts[row.page_id].encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        equal = [i for i, t in texts.items() if i is not None and t == texts[row.page_id]]
        if row.record_type == "revisit":
            revisits += 1
            assert row.refers_to == min(equal) and len(payload) >= min_bytes and row.payload is None
        else:
            assert row.refers_to is None and bytes(row.payload) == payload
            assert row.page_id is None or row.page_id == min(equal) or len(payload) < min_bytes
    assert revisits == (1 + 1 + 1 + 59 if min_bytes == 0 else 1)


def test_files_are_the_same_on_every_run(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    found = []
    for parts in (1, 5):
        folder, manifest = write_archive(pages.repartition(parts), file_bytes=500, shard_pages=10)
        store, path = fs.FileSystem.from_uri(folder)
        names = sorted(r.file for r in manifest.collect())
        assert names == sorted(f.base_name for f in store.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(".gz"))
        found.append([(n, store.open_input_file(os.path.join(path, n)).read()) for n in names])
    assert found[0] == found[1] and len(found[0]) > 5


def test_empty_table(spark):
    assert read_archive(*write_archive(spark.createDataFrame([], SCHEMA))).collect() == []
