"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    decontamination,
    near_dedup,
    pii,
    quality_rules,
    substring_dedup,
    tokenization,
    warc,
)
from meterlake.llm.context_mixing import ContextMixingModel
from meterlake.llm.quality_classifier import QualityClassifier
from meterlake.llm.texts import in_fold, split_words
from meterlake.llm.unigrams import UnigramModel
from meterlake.llm.url_filters import ALLOW, BLOCK, evaluate_urls
from meterlake.sources.dataset import read_table
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"

# Crawl-specific site rules: (host, path, action).
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# For URLs with no site rule: block gambling, adult content, drug and link spam, advertising, and pages without prose.
PATTERN_RULES = (
    ("^casino^", BLOCK),
    ("^poker^", BLOCK),
    ("^bets^", BLOCK),
    ("||adult^", BLOCK),
    ("||adult-education^", ALLOW),
    ("^porn^", BLOCK),
    ("^xxx^", BLOCK),
    ("^cheap^*pills^", BLOCK),
    ("||spam^", BLOCK),
    ("||ads^", BLOCK),
    ("/wp-login.php", BLOCK),
    ("/checkout/*^cart^", BLOCK),
    (".exe|", BLOCK),
)


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language's calibrated cutoffs."""
    evaluated = quality_rules.evaluate_documents(
        load_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching site rule or pattern."""
    site_rules = literal_table(
        spark, SITE_RULES, "host string, path string, action string"
    )
    pattern_rules = literal_table(spark, PATTERN_RULES, "pattern string, action string")
    evaluated = evaluate_urls(
        read_table(spark, data_dir, "pages"), site_rules, pattern_rules
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "pattern")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenization.round_trip(
        load_documents(spark, data_dir), tokenizer_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return near_dedup.cluster_near_duplicates(load_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a span digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return pii.detect_pii(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models fitted on 90% of the corpus."""
    docs = load_documents(spark, data_dir)
    is_held_out = in_fold(0, 10)
    baseline = UnigramModel.fit(docs.where(~is_held_out))
    model = ContextMixingModel.fit(docs.where(~is_held_out))
    scores = model.score(docs).join(baseline.score_texts(docs), "digest")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and which benchmark items it matches."""
    return decontamination.find_contamination(
        load_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, with a third of the documents held out from training."""
    docs = load_documents(spark, data_dir)
    scores = train_classifier(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to Zstandard-compressed WARC archives and read back each page's record."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words substring deduplication removes from each document, and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        load_documents(spark, data_dir)
    )
    remaining_digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, "documents")


def train_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the labels in ``data_dir``, holding out a third of the documents for evaluation."""
    return QualityClassifier.fit(
        docs.where(~_is_holdout()), read_table(docs.sparkSession, data_dir, "labels")
    )


def tokenizer_path() -> str:
    """Return the tokenizer model's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_holdout() -> Column:
    return in_fold(1, 3)
