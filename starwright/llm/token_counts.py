"""Token counts per text with a cache of earlier results.

Texts are looked up by digest: what a tokenizer version has counted before is
joined from the cache, and only distinct new texts are encoded and appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, shared_folder, stored
from starwright.llm.words import column_bytes, slices

CACHE_SETTING = "spark.starwright.llm.token_cache"
CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
LIMIT = 4096


def _count(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            column, counts = batch.column("text"), []
            for first, last in slices(column_bytes(column)[1]):
                texts = [text or "" for text in column.slice(first, last - first).to_pylist()]
                counts += map(len, encoder.encode(texts, num_threads=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
            )

    return count


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def count_tokens(
    docs: DataFrame, model: bytes, cache: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text with a SentencePiece model.

    ``cache`` is a folder of shared storage that holds earlier counts by
    tokenizer version and digest of the text; new counts are appended to it.
    The normal form of a text is its UTF-8 content, null being empty, so
    equal digests always mean equal tokens. Returns ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit`` for every row of ``docs``.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(model).hexdigest()[:16]
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    digested = texts.withColumn("digest", F.sha2("text", 256))
    asked = stored(digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))

    wanted = asked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if _exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        wanted = wanted.join(known, "digest", "left_anti")
    # One row stands for each missing text; the long texts themselves are
    # shuffled once, by id.
    wanted = stored(wanted).withColumnRenamed("digest", "wanted")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"])
    todo = texts.join(wanted, same).select(F.col("wanted").alias("digest"), "text")
    todo = todo.where(F.sha2("text", 256) == F.col("digest"))
    counted = todo.mapInArrow(_count(model), "digest string, n_tokens long").dropDuplicates(["digest"])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    # Two runs may have appended the same text; its counts are equal.
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    known = stored(known.join(asked, "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return asked.join(known, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def run_count_tokens(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents.

    ``model_path`` names a SentencePiece model; by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names. The cache is
    the folder in ``spark.starwright.llm.token_cache``; without that setting
    the session starts a new one on shared storage.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    cache = spark.conf.get(CACHE_SETTING, None)
    if not cache:
        run = hashlib.sha256(os.urandom(16)).hexdigest()[:16]
        cache = f"{shared_folder(spark)}/llm-token-cache-{run}"
    return count_tokens(read_table(spark, sf_dir, "documents"), model, cache)
