"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage is materialized as Parquet and read back by the next, so losing an executor only recomputes the current
stage. Cheap filters run first to reduce the input to the stages that shuffle.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination.overlaps import remove_overlaps
from holdfast.llm.dedup.minhash import drop_near_duplicates
from holdfast.llm.quality.decision_list import filter_by_rules, learn_decision_list
from holdfast.llm.quality.rule_ensemble import filter_by_score, fit_rule_ensemble
from holdfast.llm.support.tables import read_text_table
from holdfast.llm.tokens.packing import pack_documents
from holdfast.session import build_session, materialize, release, releases_scratch


def _load_training_examples(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the unfiltered documents and labels, since a stage's input may have no low-quality examples to train on."""
    return read_text_table(spark, sf_dir, "documents"), read_text_table(
        spark, sf_dir, "labels"
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble.

    Null text is scored as an empty string. Documents scoring exactly at the threshold are kept, and all documents are
    kept if there are no labels. Duplicate rows, null IDs and extra columns pass through unchanged.
    """
    return filter_by_score(
        docs, fit_rule_ensemble(*_load_training_examples(spark, sf_dir))
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the decision list, including any with null, empty or very short text.

    Duplicate rows, null IDs and extra columns pass through unchanged.
    """
    return filter_by_rules(
        docs, learn_decision_list(*_load_training_examples(spark, sf_dir))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest doc_id in each cluster.

    Duplicate rows are kept once. Rows with no words or a null ID are never treated as duplicates. Extra columns pass
    through unchanged.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from each document and drop documents that lose all their words.

    Null or empty text, duplicate rows, null IDs and extra columns pass through unchanged.
    """
    return remove_overlaps(docs, read_text_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack the resulting chunks into 2,048-token sequences.

    Null or empty text yields only the end token. Chunks of equal length are packed in doc_id order. Extra columns
    are dropped.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the full text of the documents in `sf_dir`. Empty input produces empty output."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        output_df = stage(spark, docs, sf_dir)
        docs = materialize(output_df)
        release(output_df)
        release(input_df)
    return docs


@releases_scratch
def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
