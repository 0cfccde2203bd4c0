"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; it is
written as parquet and read again as the next stage's documents. Rows without
an id are judged like all others, under a key made from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.llm.decontamination import find_leaks
from marketscope.llm.jaccard import near_duplicates
from marketscope.llm.packing import pack_documents
from marketscope.llm.quality import judge_quality
from marketscope.llm.queries import word_tokenizer
from marketscope.llm.storage import stored
from marketscope.llm.substrings import remove_repeats


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the id or, where it is null, a number made from the text, above all usual ids."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("row_key", F.coalesce("doc_id", made.cast(docs.schema["doc_id"].dataType)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = with_key(docs)
    verdicts = judge_quality(keyed.withColumn("doc_id", F.col("row_key")), spark.read.parquet(f"{folder}/labels.parquet"))
    kept = verdicts.where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    keyed = with_key(docs)
    groups = near_duplicates(keyed, 5, 80, doc_id="row_key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document holds; other texts stay as they are."""
    keyed = with_key(docs)
    cut = (remove_repeats(keyed, 50, doc_id="row_key").where("n_removed > 0")
           .select(F.col("doc_id").alias("row_key"), "kept_text").dropDuplicates(["row_key"]))
    text = F.coalesce("kept_text", "text")
    return (keyed.join(cut, "row_key", "left")
            .withColumns({"n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.length("kept_text")),
                          "text": text}).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_key(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_id="row_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
