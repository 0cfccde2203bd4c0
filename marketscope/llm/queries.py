"""Each operator applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys
from marketscope.llm import (decontamination, jaccard, language, licenses, packing, quality, secrets, sharding,
                             substrings, toxicity, urls, vector_codes)
from marketscope.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str = "doc_id"):
    """Documents of fold 0 are held out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in eight shards whose row counts differ by at most one."""
    shards = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), 8)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left after removing 13-word passages of earlier documents."""
    return substrings.remove_repeats(_table(spark, folder, "documents"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep."""
    verdicts = quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return verdicts.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold() != 0).select("doc_id", "toxic")
    return toxicity.score_toxicity(docs, docs.join(labels, "doc_id")).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return language.identify_languages(docs, docs.where(_fold() != 0)).select(
        "doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with their lexical neighbours into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer()).drop("ids")


def word_tokenizer() -> str:
    """The word-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85 percent."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), 4, 85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow each page, by rules and by what its path template says."""
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of the basic kinds, and the places of all."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = f"{work_dir(spark, 'llm')}/secrets-{uuid.uuid4().hex}"  # a new one, so all documents are scanned
    found = secrets.find_secrets(docs, ledger, ["doc_id"])
    basic = [r.kind for r in secrets.RULES[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kinds = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(listed(of_kinds(basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in eight parts of 16 entries each, with the error per vector and label."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_on_keys(codes, per_label, ["label"]).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
