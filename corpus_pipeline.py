"""Turn a table of documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables) and works on all rows that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import drop_contaminated
from gridcast.llm.jobs import table, tokenizer_file
from gridcast.llm.neardup import drop_near_duplicates
from gridcast.llm.packing import pack_texts
from gridcast.llm.quality import fit_quality, keep_good
from gridcast.llm.repeats import cut_repeats
from gridcast.session import cut_lineage

#: Passages of so many words are cut where they repeat.
PASSAGE_WORDS = 51


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs, fit_quality(docs, table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words or of 400 bytes that occur more than once; a document that loses all its text stays, empty."""
    cut = cut_repeats(docs, "string", n_words=PASSAGE_WORDS).select("row.*", "text").select(*docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` table; each result is written and read again by the next stage."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
