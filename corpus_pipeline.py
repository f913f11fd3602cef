"""Clean, deduplicate and tokenize raw documents, then pack the chunks into training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the corpus folder. All but the
last return the columns of `documents`. Order matters: quality filtering runs first so that a
low-quality document cannot represent a duplicate group, document-level deduplication runs before
passage-level deduplication, and tokens are counted last.

Every stage processes texts without truncation and returns empty output for empty input. Nulls in
columns other than `text` and extra columns of any name pass through, and a stage that modifies
text recomputes `n_chars`. Each stage documents how it handles null texts and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from daybook.llm import packing, quality_rules, secret_scan, simhash, substring_dedup
from daybook.llm.frames import WORD, stage
from daybook.llm.queries import END_OF_DOCUMENT, MANIFEST
from daybook.llm.tables import read_table
from daybook.runtime import scratch_folder

LEDGER_CONF_KEY = "spark.daybook.secretLedger"


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds certified for their language.

    Null, empty and very short texts are dropped. Other rows are unchanged, including duplicates.
    """
    return quality_rules.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 3, keeping the lowest id in each group.

    Duplicate rows form one group, as do all texts without words, including nulls.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the lowest id.

    Documents left without words are dropped, including null and empty ones. Rows that share an id,
    or have null ids, are not deduplicated against each other.
    """
    deduped_df = substring_dedup.remove_duplicate_passages(
        docs, substring_dedup.find_duplicate_passages(docs)
    )
    return _with_lengths(deduped_df.filter(col("text").rlike(WORD)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Null texts stay null.

    If `spark.daybook.secretLedger` is set to a folder, later runs scan only new texts.
    """
    ledger_path = spark.conf.get(LEDGER_CONF_KEY, None) or scratch_folder(
        spark, "secret-ledger"
    )
    return _with_lengths(secret_scan.redact(docs, ledger_path))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids, their checksum and its position in a sequence.

    Every row is packed; null text is treated as empty. `packing.build_sequences` pads the result.
    """
    chunks_df = packing.tokenize_and_chunk(docs, end_id=END_OF_DOCUMENT)
    return packing.pack_tightly(chunks_df).select(*MANIFEST, "token_ids")


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared folder as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
