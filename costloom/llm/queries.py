"""Run each operator with standard settings on a folder of ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.decontamination import with_benchmark_matches
from costloom.llm.documents import ensure_parallelism, read_table
from costloom.llm.html_extraction import fit_extractor, with_main_text
from costloom.llm.jaccard_join import jaccard_join
from costloom.llm.line_dedup import remove_repeated_units
from costloom.llm.packing import pack_by_powers_of_two
from costloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from costloom.llm.quality_rules import BASE_RULES, with_rule_results
from costloom.llm.spans import count_span_bytes, remove_spans
from costloom.llm.suffix_dedup import with_repeated_spans
from costloom.llm.token_counts import UnigramModel, with_token_counts
from costloom.llm.token_files import read_token_files, write_token_files
from costloom.session import create_scratch_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
FILE_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    """Return true for the third of the documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_standard_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train on ``labels.quality``, excluding the holdout set. ``n_chars`` is the only metadata feature."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(
        read_table(spark, folder, "documents"), labels, metadata=["n_chars"]
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(_read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout set."""
    docs = ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    )
    scored = with_quality_scores(docs, fit_standard_quality_model(spark, folder))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it is too short or too repetitive, and all failed rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return with_rule_results(_read_documents(spark, folder)).select(
        "doc_id", *count_columns, base_failed, "kept", failed
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best match."""
    matched = with_benchmark_matches(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matched.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "start_word",
        "end_word",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages whose markup identifies their main content."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = with_main_text(ensure_parallelism(pages), fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bytes in each document covered by repeated 200-byte windows, and a digest of the rest."""
    text = F.coalesce("text", F.lit(""))
    spans = F.col("repeated_spans")
    return with_repeated_spans(_read_documents(spark, folder)).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans(text, spans).cast("binary"), 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus; return each document's text and removed spans."""
    removed = F.col("removed_spans")
    return remove_repeated_units(_read_documents(spark, folder)).select(
        "doc_id",
        F.size(removed).cast("long").alias("n_spans"),
        count_span_bytes(removed).alias("n_removed"),
        removed,
        F.coalesce("text", F.lit("")).alias("text"),
    )
