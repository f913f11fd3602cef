"""Queries that run each operator with production settings on the full tables of a corpus directory.

Large outputs such as token ids are reduced to digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from daybook.llm import (
    bpe,
    chat_format,
    embedding_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
)
from daybook.llm.frames import stage
from daybook.llm.tables import read_table
from daybook.llm.text_signals import with_signals
from daybook.runtime import scratch_folder

END_OF_DOCUMENT = 1
MIN_QUALITY_SCORE = 0.3
LABEL_FOLDS = 5
MANIFEST = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

# PII to mask before training: email addresses and long numbers.
MASKS = {
    r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+": "<email>",
    r"[0-9]{7,}": "<number>",
}


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs, end_id=END_OF_DOCUMENT)
    return packing.pack_tightly(chunks, keep_tokens=False).select(*MANIFEST)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode(read_table(spark, data_dir, "documents"), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest for base rules, spans for all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_scan.scan(docs, scratch_folder(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_duplicate_passages(
        docs, substring_dedup.find_duplicate_passages(docs), report=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts and whether it meets its language's certified cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signals = stage(with_signals(docs).select("doc_id", "lang", "signals"), "signals")
    evaluated = quality_rules.apply_cutoffs(
        signals, quality_rules.calibrate(signals, labels)
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *[f"signals.{name}" for name in count_fields],
        "base_failed",
        "kept",
        "failed_rules",
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking email addresses and long numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    indexed = stage(token_counts.index_tokens(docs), "token-index")
    masked = token_counts.replace_matches(
        indexed.withColumn("before", col("n_tokens")), MASKS
    )
    return masked.selectExpr(
        "doc_id",
        "before AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_masked",
        "reencoded_chars",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and near-duplicate group at a cosine threshold of 0.95."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant responses."""
    return chat_format.format_chats(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five label folds held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0
    features = quality_classifier.with_features(docs)
    features = stage(features.select("doc_id", "features"), "features")
    model = quality_classifier.train(features, labels.filter(~is_held_out))
    return quality_classifier.with_scores(features, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
