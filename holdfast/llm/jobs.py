"""Jobs that run the text operators on the tables in a data directory and select the report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.chat.conversations import format_conversations, link_quotations
from holdfast.llm.decontamination.overlaps import find_overlaps
from holdfast.llm.dedup.minhash import near_duplicate_groups
from holdfast.llm.dedup.sketches import MinHashSettings
from holdfast.llm.language_id.identification import identify_languages
from holdfast.llm.language_model.scoring import score_documents
from holdfast.llm.licenses.scan import scan_licenses
from holdfast.llm.quality.decision_list import evaluate_rules, learn_decision_list
from holdfast.llm.quality.rule_ensemble import fit_rule_ensemble, score_quality
from holdfast.llm.support.tables import in_fold, read_text_table
from holdfast.llm.tokens.counting import count_tokens
from holdfast.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    assign_pieces_to_sequences,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license of each row in ``files``, declared in the file or inherited from a parent directory."""
    return scan_licenses(read_text_table(spark, data_dir, "files"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``conversations`` as training text, in reply order and with quotations removed."""
    return format_conversations(
        link_quotations(read_text_table(spark, data_dir, "conversations"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap per document: matched word count, matched item count and a hash of the item IDs."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSettings(shingle_words=2)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the documents."""
    return score_documents(_read_documents(spark, data_dir), held_out=in_fold(10, 0))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the fixed and the learned quality rules."""
    documents = _read_documents(spark, data_dir)
    return evaluate_rules(
        documents,
        learn_decision_list(documents, read_text_table(spark, data_dir, "labels")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good, training on the labels of 80% of the documents."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_rule_ensemble(
        documents, read_text_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 4,096-token context window."""
    return count_tokens(_read_documents(spark, data_dir))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token IDs with a checksum."""
    pieces = split_into_pieces(_read_documents(spark, data_dir))
    return assign_pieces_to_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' token IDs into padded 2,048-token sequences and list the documents in each."""
    return assemble_sequences(pack_documents(_read_documents(spark, data_dir)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, training on 75% of the documents."""
    languages = identify_languages(
        _read_documents(spark, data_dir), held_out=in_fold(4, 2)
    )
    return languages.select(
        "doc_id", "held_out", F.col("nearest").alias("lang_pred"), "score", "rejected"
    )
