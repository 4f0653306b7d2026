"""Jobs on the text tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.centroids import cluster_vectors
from gridcast.llm.decontamination import contamination
from gridcast.llm.lattice import load_pieces, score_texts
from gridcast.llm.licenses import scan_licenses
from gridcast.llm.neardup import near_duplicates
from gridcast.llm.packing import pack_texts
from gridcast.llm.quality import fit_quality, judge_quality
from gridcast.llm.repeats import count_repeated_words, cut_repeats, text_key
from gridcast.llm.setjoin import join_similar
from gridcast.llm.spelling import count_words, group_spellings, letter_runs, slip
from gridcast.llm.urls import SiteRule, judge_urls
from gridcast.llm.warc import read_archives, write_archives
from gridcast.session import checkpoint_dir

#: Sites by host and path; the longest rule that fits a URL decides.
SITE_RULES = (
    SiteRule("com/", "allow"),
    SiteRule("example.com/en/", "block"),
    SiteRule("www.example.com/en/", "allow"),
    SiteRule("net/es/", "block"),
    SiteRule("net/fr/", "block"),
)

#: Passages of so many words count as repeated, however short they are.
PASSAGE_WORDS = 51


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the fixed rules and by its likeness to trusted documents."""
    documents = table(spark, folder, "documents")
    return judge_quality(documents, fit_quality(documents, table(spark, folder, "labels")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the site rules, else by the globs for pages without prose."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back from them."""
    archives = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), archives)
    return (read_archives(spark, archives, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into windows; one row per piece with a checksum of its ids."""
    pieces = pack_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by the word and spelling model learned from nine tenths of them."""
    return score_texts(table(spark, folder, "documents"), load_pieces(tokenizer_file("piece_bpe_32k.model")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find license notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 400 bytes that occurs more than once out of the documents.

    ``n_repeated_words`` also counts words in repeated runs of ``PASSAGE_WORDS`` words that are too short in bytes to be cut.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    cut = (cut_repeats(documents.withColumn("text_key", text_key()))
           .select("row.*", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")))
    return (cut.join(count_repeated_words(documents, PASSAGE_WORDS), "text_key", "left").drop("text_key")
            .withColumn("n_repeated_words", F.coalesce("n_repeated_words", F.lit(0).cast("long"))))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spellings of the documents' words, with slips of one letter at fixed places."""
    runs = letter_runs(table(spark, folder, "documents"))
    return group_spellings(count_words(runs.select(slip(F.col("doc_id"), F.col("run")).alias("word"))))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share four fifths of their five-word shingles, without missing a link."""
    return join_similar(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids in five rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"))
