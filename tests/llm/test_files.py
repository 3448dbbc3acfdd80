"""Operators that write files: archives and shards."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from itertools import product

import pyarrow.fs
from pyspark.sql import functions as F

from ratingkit.llm import warc
from ratingkit.llm.resharding import cheapest_flow, plan_transfers, reshard, write_blocks
from ratingkit.llm.warc import payload_chunks, read_archives, write_archives
from tests.llm.corpus import frame, odd_documents


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    texts = {r[0]: r[1] for r in odd_documents()}
    pages = frame(spark, odd_documents()).select(F.col("doc_id").alias("page_id"), F.lit("http://a.test/ä b\r\n").alias("url"), F.col("text").alias("html"), F.lit(1).alias("chunk"))
    files = write_archives(payload_chunks(pages), f"{tmp_path}/warc")
    rows = sorted(read_archives(files, f"{tmp_path}/warc").collect(), key=lambda r: (r.page_id is not None, r.page_id, r.chunk))
    last = [r for r in rows if r.last]
    assert len(last) == len(odd_documents()) and any(r.chunk > 3 for r in rows)
    payloads = {k: (t or "").encode() for k, t in texts.items()}
    for row in last:
        own = payloads[row.page_id]
        first = min((k for k, other in payloads.items() if k is not None and other == own), default=None)
        assert row.payload_bytes == len(own)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", first) if first not in (None, row.page_id) else ("response", None))
        if row.record_type == "response" and row.page_id != 11:  # 11 is there twice
            assert b"".join(r.data for r in rows if r.page_id == row.page_id) == own
    one = pyarrow.fs.LocalFileSystem().open_input_stream(files.first().path, compression=None).read()
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_not_revisits(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcd"), (4, None, "abcd")], "page_id long, url string, html string")
    got = {r.page_id: r.refers_to for r in payload_chunks(pages, least_bytes=3).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(payload_chunks(pages), f"{tmp_path}/warc"), f"{tmp_path}/warc").count() == 0


def test_cheapest_flow_equals_brute_force():
    arcs = [("s", "a", 3, 1), ("s", "b", 2, 4), ("a", "b", 2, 1), ("a", "t", 1, 9), ("b", "t", 4, 2)]

    def value(flow):
        net = Counter()
        for (a, b, _, _), n in zip(arcs, flow):
            net[a] -= n
            net[b] += n
        return None if net["a"] or net["b"] else (-net["t"], sum(n * arc[3] for n, arc in zip(flow, arcs)))

    best = min(v for v in map(value, product(*(range(c + 1) for _, _, c, _ in arcs))) if v)
    assert value(cheapest_flow(arcs, "s", "t")) == best


def test_transfers_move_as_little_as_they_can():
    blocks = {(0, 0): (10, 1000), (0, 1): (10, 10), (1, 0): (4, 40)}
    pieces = plan_transfers(blocks, 3)
    assert sum(p.last - p.first for p in pieces) == 12 and sum(p.last - p.first for p in pieces if p.block == 1) == 10
    assert plan_transfers({(0, 0): (5, 5), (1, 0): (4, 4)}, 2) == []
    assert plan_transfers({}, 4) == []


def test_shards_are_even_and_complete(spark, tmp_path):
    rows = [(k, "x" * (k % 50), None, None, None) for k in range(100, 500)] + odd_documents()
    df = frame(spark, rows).selectExpr("*", "'x' shard", "'y' slot")
    write_blocks(df, F.when(F.col("doc_id") < 350, 0).otherwise(F.pmod("doc_id", F.lit(5))), f"{tmp_path}/old")
    got = reshard(spark, f"{tmp_path}/old", 7).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in got)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_no_documents_to_shard(spark, tmp_path):
    write_blocks(frame(spark, []), F.lit(0), f"{tmp_path}/old")
    assert reshard(spark, f"{tmp_path}/old", 4).count() == 0
