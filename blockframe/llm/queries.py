"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from blockframe.llm import (byte_bpe, chat, clustering, imatch, language_model, packing, quality_rules, repeated_passages,
                            search, secrets, simhash, site_quality, warc)
from blockframe.llm.neighbours import with_next
from blockframe.session import read_table, run_dir

_RANKS = "byte_bpe_50k.tiktoken"
_TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of documents: good are those of good quality that are not toxic."""
    label = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))
    return read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), label.alias("label"))


def site_qualities(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document by its text, host and section."""
    return site_quality.judged(_documents(spark, root), quality_labels(spark, root)).select("row.doc_id", F.expr("* except (row)"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score(_documents(spark, root).withColumn("train", ~F.coalesce(held_out, F.lit(False))), "train")
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "train_words")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as read back from normalised web archives that were written from them."""
    folder = run_dir(spark, "warc")
    warc.write(read_table(spark, root, "pages"), f"{folder}/streams")
    warc.normalise(spark, f"{folder}/streams", f"{folder}/archives").agg(F.sum("records")).first()
    id = lambda c: F.nullif(F.col(c), F.lit("null")).cast("long")
    return warc.read(spark, f"{folder}/archives").select(
        id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", id("refers_to").alias("refers_to"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and the hash of what is left."""
    cut = repeated_passages.remove_repeats(_documents(spark, root).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trips(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The number and hash of each document's token ids, and the hash of the text decoded from them."""
    ranks = _tokenizer_file(_RANKS, tokenizers)
    encoded = byte_bpe.encode(_documents(spark, root).select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether the weighed quality rules keep it."""
    measured = quality_rules.with_measures(_documents(spark, root).select("doc_id", "text")).withColumn("doc_id", F.col("row.doc_id"))
    return quality_rules.judged(measured.drop("row")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    pieces = packing.pack(_documents(spark, root), _tokenizer_file(_TOKENIZER, tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context_size", "step_group")


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations that no other continues, as chat training text."""
    return chat.render(read_table(spark, root, "conversations"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints react when the second half of a text is replaced by the start of the next one."""
    docs = _documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = imatch.lexicon(docs)
    printed = docs.select("*", imatch.fingerprint(F.col("text"), lexicon).alias("fingerprint"))
    pairs = with_next(printed, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    n_chars, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    pairs = pairs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
                         imatch.fingerprint(F.col("edited"), lexicon).alias("edited_fingerprint"), "next_fingerprint")
    return pairs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding and how closely the clusters fit."""
    found = clustering.cluster(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds something that looks like a secret; the three commonest kinds are counted."""
    found = secrets.scan(_documents(spark, root).select("doc_id", "text")).select("row.doc_id", "found")
    counted = ("assign", "access", "hex")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("found", lambda x: x["kind"].isin(*counted)))
    return found.select("doc_id", *map(number, counted), F.sha2(base, 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search.search(_documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
