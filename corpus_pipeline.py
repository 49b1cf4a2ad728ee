"""Build training sequences from raw documents: filter, deduplicate documents and spans, decontaminate and pack.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from costloom.llm.decontamination import drop_contaminated
from costloom.llm.documents import ensure_parallelism, read_table
from costloom.llm.jaccard_join import drop_near_duplicates
from costloom.llm.quality_classifier import filter_by_quality_score
from costloom.llm.queries import fit_standard_quality_model, standard_sequences
from costloom.llm.runtime import materialise
from costloom.llm.suffix_dedup import remove_repeated_spans
from costloom.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below 0.5."""
    return filter_by_quality_score(
        ensure_parallelism(docs), fit_standard_quality_model(spark, sf_dir)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with a null id are kept."""
    return drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte spans and recompute ``n_chars`` for modified texts.

    Documents that become empty are dropped. Those that were already null or empty are unchanged.
    """
    return remove_repeated_spans(ensure_parallelism(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into sequences whose lengths are powers of two."""
    return standard_sequences(ensure_parallelism(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training sequences."
    )
    parser.add_argument(
        "folder", help="folder with documents, labels and benchmark in Parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
