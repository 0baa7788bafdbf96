"""Build training sequences from raw documents: language filtering, exact and near deduplication, PII redaction, packing.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns. See the operators for how nulls, ties and duplicate rows are handled. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import materialize_result, release_materialized
from reelmill.llm.corpus import read_table
from reelmill.llm.exact_dedup import drop_exact_duplicates
from reelmill.llm.language import fit_language_model, filter_by_language
from reelmill.llm.pii import redact_pii
from reelmill.llm.queries import pack_for_training
from reelmill.llm.simhash import drop_near_duplicates
from reelmill.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled documents and drop texts with no letters or no likely language."""
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (SimHash Hamming distance <= 3), keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, if present, for the redacted texts."""
    return redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ids and position."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory.

    Once a result is written, the stage's intermediate tables and the previous stage's result are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
