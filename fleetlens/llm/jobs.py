"""The operators applied to the tables of a data folder, one function for each result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bagminhash import near_documents
from fleetlens.llm.decontaminate import benchmark_leaks
from fleetlens.llm.embeddings import near_embeddings
from fleetlens.llm.fill_middle import fill_in_middle, restored_text
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.personal_data import REPORTED_ALWAYS, listed, of_kinds, personal_data
from fleetlens.llm.quality import QualityModel, document_statistics, fit_quality, score_quality
from fleetlens.llm.repeats import without_repeats
from fleetlens.llm.shards import balanced_shards
from fleetlens.llm.storage import stored
from fleetlens.llm.token_alignment import align_tokenizers
from fleetlens.llm.token_files import read_documents, write_token_files
from fleetlens.llm.tokens import default_tokenizer, tokenizer_file
from fleetlens.llm.url_rules import UrlRule, judge_urls
from fleetlens.llm.warc import read_warc, write_warc
from fleetlens.session import scratch_path

URL_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)
SHARDS = 40
#: Bytes a row takes in a shard besides its text.
ROW_BYTES = 16

#: Texts with a lower score are not worth training on.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page by the longest URL rule that fits."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = balanced_shards(
        table(spark, data_dir, "documents"), F.col("doc_id"), F.octet_length(text) + ROW_BYTES, SHARDS, text_crc32=F.crc32(text.cast("binary"))
    )
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), default_tokenizer())


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token files and report what the files hold of each."""
    folder = scratch_path(spark, "token-files")
    shards = write_token_files(table(spark, data_dir, "documents"), folder, default_tokenizer())
    return read_documents(shards, folder).withColumnRenamed("key", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all crawled pages as WARC files and report what the archives hold of each."""
    folder = scratch_path(spark, "warc")
    archives = read_warc(write_warc(table(spark, data_dir, "pages"), folder), folder)
    return archives.withColumnRenamed("key", "page_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-equal embeddings of the same label."""
    return near_embeddings(table(spark, data_dir, "embeddings"))


def held_out(key: str) -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def known_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """A model learnt from the labels that are not held out."""
    known = labels.where(~held_out("doc_id")).select(F.col("doc_id").cast("long").alias("key"), F.col("quality").alias("label"))
    return fit_quality(statistics.join(known, "key"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents."""
    statistics = stored(document_statistics(table(spark, data_dir, "documents")), "statistics")
    scores = score_quality(statistics, known_quality(statistics, table(spark, data_dir, "labels")))
    return scores.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-equal documents."""
    return near_documents(table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take passages of 100 bytes and more that occur earlier out of all documents."""
    return without_repeats(table(spark, data_dir, "documents")).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    kinds = [kind.name for kind in REPORTED_ALWAYS]
    found = personal_data(table(spark, data_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        *(F.size(of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(of_kinds(F.col("spans"), *kinds)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the middle of all documents to the end, and take the results apart again."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        F.col("key").alias("doc_id"),
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in all documents."""
    found = align_tokenizers(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("key", "doc_id")
