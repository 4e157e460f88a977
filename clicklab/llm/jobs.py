"""Jobs: each operator over the tables of a data folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm import alignment, decontaminate, extraction, licenses, neardup, negatives, perplexity, pieces, shards, substring, toxicity, urlfilter, warc
from clicklab.session import work_dir
from clicklab.sources.tables import read_table

#: Rules for URLs: host, path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, with a digest of what stays."""
    kept = substring.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontaminate.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the perplexity verdict of each document."""
    return perplexity.quality(read_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document, with a digest of the text that they decode to."""
    model = piece_model()
    coded = pieces.decode(pieces.encode(read_table(spark, data_dir, "documents"), model), model)
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of SentencePiece line up in each document, and how usual their pairs are."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    aligned = alignment.align(read_table(spark, data_dir, "documents"), byte_file, piece_model())
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    counted = alignment.count_links(aligned.withColumns({"n_links": F.size("links").cast("long"), "groups_sha256": digest}).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector has the next label instead of its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and the one document of a group that stays."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL rule that decides on each page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def pack_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts together."""
    placed = shards.shard(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out=held_out)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices documents have."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"), licenses.notices(spark))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back.

    Payload figures of responses come from the payloads read; a revisit has
    none of its own and carries those of the page it refers to.
    """
    warc.register(spark)
    folder = work_dir(spark, "warc")
    warc.records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    read = lambda kind: spark.read.format("warc").load(folder).where(F.col("record_type") == kind)  # one source for each condition
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    responses = read("response").withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    both = responses.unionByName(read("revisit"))
    return both.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, without what surrounds it on the pages of its site."""
    return extraction.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
