import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from crumbline.llm import archives


def expected_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_round_trip(spark, scratch_dir, chunk_bytes):
    texts = ["plain", "", None, "é" * 9, "a\r\n\r\nb WARC/1.1\r\nWARC-Type: response\r\n\r\n", "ends WARC/1.1",
             "plain", "", "x" * 50]
    pages = spark.createDataFrame([(i, f"http://a/{i} WARC/1.1", t, "own") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string, digest string").repartition(3)
    path = f"{scratch_dir}/archive"
    archives.write_archive(pages, path, chunk_bytes=chunk_bytes)
    records = archives.read_records(spark, path).collect()
    found = {int(r["record_id"].removeprefix("<urn:page:").split("#")[0]): r for r in records}
    assert len(records) == len(found) == len(texts)
    for i, text in enumerate(texts):
        payload, first = (text or "").encode(), [t or "" for t in texts].index(text or "")
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == expected_digest(payload)
        assert found[i]["intact"]
        assert found[i]["record_type"] == ("response" if first == i else "revisit")
        assert found[i]["refers_to"] == (None if first == i else f"<urn:page:{first}>")
    data = archives.read_chunks(spark, path).where("record_type is null or record_type = 'response'")
    whole = data.groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "data"))).alias("c"))
    payloads = sorted(b"".join(c["data"] for c in row["c"]) for row in whole.collect())
    assert payloads == sorted({(t or "").encode() for t in texts})


def test_binary_payloads_small_ones_and_empty_tables(spark, scratch_dir):
    raw = bytes(range(256)) * 3
    pages = spark.createDataFrame([(1, None, raw), (2, None, raw), (3, None, b"s"), (4, None, b"s")],
                                  "page_id long, url string, html binary")
    archives.write_archive(pages, f"{scratch_dir}/a", revisit_bytes=10, chunk_bytes=100)
    records = archives.read_records(spark, f"{scratch_dir}/a").collect()
    assert all(r["intact"] for r in records)
    assert sorted(r["record_type"] for r in records) == ["response"] * 3 + ["revisit"]
    archives.write_archive(pages.limit(0), f"{scratch_dir}/b")
    assert archives.read_records(spark, f"{scratch_dir}/b").count() == 0
