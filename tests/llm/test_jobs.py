"""Jobs over whole tables: the pipeline, held-out documents and edited texts, on rows made up for the test."""

import hashlib
import random
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from blockframe.llm import quality_rules, queries
from blockframe.llm.shared import stored
from test_quality import prose

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"


def folder_of(spark, texts):
    root = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(i, t, f"host{(i or 0) % 3}", "en", len(t or "")) for i, t in texts], DOCUMENTS)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).filter("doc_id % 2 = 0").write.parquet(f"{root}/labels.parquet")
    return root


def test_pipeline(spark):
    rng = random.Random(3)
    clean = [(i, prose(rng, 80)) for i in range(60)]
    texts = clean + [(100 + i, clean[i][1]) for i in range(10)] + [(200, None), (201, ""), (202, "# | # |")]
    pieces = corpus_pipeline.run(spark, folder_of(spark, texts)).collect()
    kept = {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        kept[r["doc_id"]] = kept.get(r["doc_id"], b"") + r["ids"]
    assert set(kept) == {i for i, _ in clean}  # copies and texts without content are gone
    assert all(np.frombuffer(ids, "<u4")[-1] == 0 for ids in kept.values())


def test_pipeline_without_documents(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [])).count() == 0


def test_stored_texts_take_little_room(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").coalesce(1)
    files = stored(docs, "texts").inputFiles()
    assert files and {pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0).column(1).compression for f in files} == {"ZSTD"}
    # measured texts come from a checkpoint, which Spark can remove, and not from files that stay
    judged = quality_rules.judged(quality_rules.with_measures(docs))
    assert judged.count() == 2 and not judged.inputFiles()


def test_held_out_documents_teach_nothing(spark):
    texts = [(i, f"word{i} shared") for i in range(40)] + [(None, "shared")]
    held = {i for i, _ in texts if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    assert held
    for r in queries.text_probabilities(spark, folder_of(spark, texts)).collect():
        assert r["held_out"] == (r["doc_id"] in held)
        # an own word is known only where its document was learned from
        assert r["n_known"] == r["n_tokens"] - r["held_out"]


def test_edited_texts(spark):
    texts = [(5, "abcdefg"), (9, "é🙂"), (-2, None), (3, "0123456789"), (4, "x")]
    rows = queries.edited_fingerprints(spark, folder_of(spark, texts)).collect()
    order = sorted(texts, reverse=True)
    want = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        want[i] = (len(text), hashlib.sha256((text[:len(text) - half] + (following or "")[:half]).encode()).hexdigest())
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in rows} == want
