"""Convert raw documents to token ids: quality-filter, deduplicate, decontaminate, redact PII, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontamination, near_dedup, pii, queries, tokenization
from meterlake.sources.dataset import read_table
from meterlake.sources.scratch import materialize, temporary_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop all documents scoring below 0.5.

    Null text is scored as empty, and duplicate rows get the same score. Without labels, no rows are dropped. All
    columns are preserved.
    """
    return queries.train_classifier(docs, sf_dir).accepted(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, null ids sort last, and identical rows collapse to one. All columns are
    preserved.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept, as are all columns."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows, columns and nulls are preserved."""
    return pii.redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. Null or empty text yields only the EOS id."""
    return tokenization.encode_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an executor only
    requires recomputing tasks of the current stage.
    """
    docs = queries.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the output, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with temporary_scratch(spark):
        run_pipeline(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
