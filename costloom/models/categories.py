"""Suggest account categories from ledger line descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators.lineage import written_out

# Feature hashing fixes the number of weights per category, regardless of vocabulary size.
WORD_BUCKETS = 1 << 14


def suggest_categories(mapped_lines: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict a category and confidence for lines that are uncategorised or dated on or after ``training_cutoff``.

    Trains a naive Bayes model on the words of earlier lines with a ``category_code``, ignoring numbers
    and case. Later lines keep their ``mapped_category``, so they serve as a holdout set for accuracy.
    Returns an empty DataFrame if there is no training data.
    """
    examples = written_out(
        mapped_lines.select(
            "batch_no",
            "source_row_id",
            F.col("category_code").alias("mapped_category"),
            (
                F.isnotnull("category_code")
                & (F.col("transaction_date") < training_cutoff)
            ).alias("is_training"),
            F.regexp_extract_all(F.upper("description"), F.lit(r"\p{L}+"), 0).alias(
                "words"
            ),
        )
    )
    training_lines = examples.filter("is_training")
    scoring_lines = examples.filter("NOT is_training")
    passthrough_cols = ("batch_no", "source_row_id", "mapped_category")
    if training_lines.isEmpty():
        return scoring_lines.select(
            *passthrough_cols,
            F.lit("").alias("suggested_category"),
            F.lit(0.0).alias("confidence"),
        ).limit(0)

    stages = [
        StringIndexer(inputCol="mapped_category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    label_indexer, hashing_tf, model = (
        Pipeline(stages=stages).fit(training_lines).stages
    )
    return model.transform(hashing_tf.transform(scoring_lines)).select(
        *passthrough_cols,
        F.get(
            F.lit(list(label_indexer.labelsArray[0])), F.col("prediction").cast("int")
        ).alias("suggested_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
