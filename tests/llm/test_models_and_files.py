"""Trained scores, benchmark search, archives and packing, on small made-up rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import plain
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import decontamination, packing, toxicity, url_filter, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n))


def test_toxicity_on_unseen_documents(documents, spark):
    # "grumbler" and "blockhead" are the made-up insults of this test.
    rows = [(i, words(i, 40) + (" you grumbler, you blockhead" if i % 4 == 0 else " good day")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(9999, None)], "doc_id long, toxic int")
    docs = documents([*rows, (5000, None), (5001, "")])
    model = toxicity.model_for(docs, labels)
    got = {r.doc_id: r.score for r in model.score(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))).collect()}
    unseen = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    right = sum((got[i] >= 0.7) == (i % 4 == 0) for i in unseen)
    assert right >= 0.95 * len(unseen) and len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    nothing = toxicity.model_for(docs, labels.limit(0))
    assert nothing.score(docs.select("doc_id", F.lit("x").alias("body"))).agg(F.max("score")).first()[0] == 0


def test_benchmark_items_are_found(documents, spark):
    items = [(k, words(1000 + k, 20 + 7 * k)) for k in range(6)] + [(7, "only three words"), (8, None), (9, "")]
    cut = items[5][1].split()
    rows = [(k, words(k, 80) + "\n" + items[k][1].upper() + " " + words(k + 50, 80)) for k in range(6)]
    rows += [(20, words(20, 500)), (21, None), (22, ""), (23, items[2][1]), (24, "x only  three\nwords y"), (25, " ".join(cut[4:])), (26, " ".join(cut[:20]))]
    got = {(r.id, r.item_id): r.similarity for r in decontamination.find_items(
        documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(got) == {(k, k) for k in range(6)} | {(23, 2), (24, 7), (25, 5)}
    assert all(got[k, k] == 1 for k in range(6))


def test_edited_benchmark_items_match_all_windows_compared(documents, spark):
    items = [(k, words(2000 + k, 60 + k)) for k in range(25)]
    rows = []
    for k, text in items:
        for edits in range(8):
            r = random.Random(100 * k + edits)
            own = text.split()
            for at in r.sample(range(len(own)), edits):
                own[at] = "edited"
            rows.append((10 * k + edits, " ".join([words(k, 9), *own, words(k + 1, 9)])))
    want = plain.benchmark_leaks(rows, items)
    got = decontamination.find_items(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.id, r.item_id) for r in got.collect()} == want
    assert 25 < len(want) < len(rows)
    assert decontamination.find_items(documents(rows), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_url_rules(spark):
    urls = ["https://a.example.org/en/12?x", "http://B.Example.ORG/es/1", "http://org", "http://xorg/", "https://s.com/de/1", None, "no url",
            "http://c.net/a#b", "https://example.org/en/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    assert got[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1] == ("b.example.org", "/es/1", "example.org/es/", "block")
    assert got[2][:3] == ("org", "", None) and got[3][2] is None and got[5][:3] == got[6][:3] == ("", "", None)
    assert got[4][2:] == ("com/de/", "block") and got[7][:2] == ("c.net", "/a") and got[8][2:] == ("org/", "allow")


def test_url_trees_on_unseen_urls(spark):
    def url(i):
        return f"http://{'cheap' if i % 2 else 'news'}{i % 7}.example.net/{'7' * 12 if i % 2 else 'story'}/{i}"
    labelled = spark.createDataFrame([(url(i), i % 2) for i in range(300)], "url string, label int")
    pages = spark.createDataFrame([(i, url(i)) for i in range(300, 400)], "page_id long, url string")
    got = {r.id: r.verdict for r in url_filter.filter_urls(pages, [], labelled).collect()}
    assert sum((got[i] == "block") == (i % 2 == 1) for i in got) >= 95


def test_every_labelled_host_has_a_block_rate(spark):
    rows = [(f"http://h{i}.a{i}.example.net/", f"h{i}.a{i}.example.net", "/", int(i % 2)) for i in range(600)] + [(None, "", "", 1)]
    model = url_filter.UrlModel(spark.createDataFrame(rows, "url string, host string, path string, label int"), max_rows=100)
    rates = {r[0]: r[1] for r in model.suffixes["site_suffix"].collect()}
    assert set(rates) == {f"a{i}.example.net" for i in range(600)} | {""}
    assert all(rates[f"a{i}.example.net"] < rates[f"a{i + 1}.example.net"] for i in range(0, 600, 2))


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", None, "", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\nx", "same"]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {r.page_id: tuple(r)[1:5] for r in warc.captures_of(spark, str(tmp_path / "w")).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, *(("response", None) if last == i else ("revisit", last)))
    whole = warc.assemble(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(whole) == 7 and all(r.request and r.metadata for r in whole)
    assert {bytes(r.capture.payload) for r in whole if r.capture.type == "response"} == {(h or "").encode() for h in html}


def test_packing(documents):
    rows = [(i, words(i, 30 * i)) for i in range(40)] + [(50, None), (51, ""), (52, "a <|endoftext|> b"), (53, "é " * 9), (None, "no id")]
    full = Tokenizer.from_file(TOKENIZER)
    want = {}
    for i, t in rows:
        ids = np.array([*full.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = ids
    got = packing.pack_documents(documents(rows), TOKENIZER, size=256).collect()
    assert {r.doc_id for r in got} == set(want)
    assert sum(r.length for r in got) == sum(map(len, want.values()))
    used = {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.length == 256 or r.piece == 0
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert len(used) <= -(-sum(map(len, want.values())) // 256) + 2
    assert packing.pack_documents(documents(rows).limit(0), TOKENIZER).count() == 0


def test_very_long_white_space_is_packed(documents):
    rows = [(1, " " * 2_000_000), (2, "a" + "\n \t" * 300_000 + "b"), (3, None)]
    got = packing.pack_documents(documents(rows), TOKENIZER).collect()
    encode = Tokenizer.from_file(TOKENIZER)
    for i, text in rows:
        assert sum(r.length for r in got if r.doc_id == i) == len(encode.encode(text or "", add_special_tokens=False).ids) + 1
