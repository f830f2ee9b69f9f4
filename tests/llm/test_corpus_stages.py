"""Each stage of the corpus preparation does its work on what the stage before kept. All texts are made up."""

import os
import random

import corpus_pipeline
from revlens.llm import packing


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


def test_near_copies_leave_one(documents, spark):
    text = prose(1)
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (None, text), (None, prose(2)), (None, prose(2)), (5, ""), (4, None), (6, " \n"), (7, prose(3)), (8, "one two")]
    docs = documents(rows)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, prose(2)), (2, text + " more"), (4, ""), (7, prose(3)), (8, "one two")]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_all_stages(documents, spark, tmp_path, monkeypatch):
    # "grumbler" and "blockhead" are the made-up insults of this test.
    item = prose(900, 40)
    rows = [(i, prose(i) + (" you grumbler, you blockhead" if i % 4 == 0 else " good day")) for i in range(300)]
    rows += [(1001, prose(1)), (1002, "a line that two documents share\n" + prose(1002)), (1003, "A line that two documents share \n" + prose(1003)),
             (1004, prose(1004) + " " + item), (1005, None), (1006, "long " * 30_000 + prose(1006))]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        def kept(spark, docs, folder, name=name, stage=stage):
            seen[name] = stage(spark, docs, folder)
            return seen[name]
        monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, kept if n == name else s) for n, s in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {n: {r.doc_id: r.text for r in df.collect()} for n, df in list(seen.items())[:-1]}
    toxic, lines, copies, clean = left.values()
    assert len([i for i in toxic if i < 300 and i % 4 == 0]) <= 3 and len([i for i in toxic if i % 4]) >= 225
    assert len(lines) == len(toxic) and lines[1002].startswith("a line") and lines[1003] == prose(1003)
    assert set(lines) - set(copies) == {1001} and set(copies) - set(clean) == {1004}
    assert {p.doc_id for p in pieces} == set(clean) and all(p.offset + p.length <= packing.SEQUENCE_LENGTH for p in pieces)
    assert os.path.isdir(tmp_path / "documents.parquet")
