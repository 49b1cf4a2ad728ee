"""Row numbering and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName
from costloom.operators.joins import broadcast_if_small
from costloom.operators.lineage import checkpointed

Order = Sequence[ColumnOrName]


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Number each group's rows from 1. Intended for groups bounded by master data, such as a year's centres."""
    return df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers.

    Spark applies the group limit to each input partition before the shuffle, so a skewed group
    is never sent to a single task in full.
    """
    return add_row_number(df, group_cols, order_by, output_col).filter(
        F.col(output_col) <= n
    )


def add_row_number_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. Group keys must not be null.

    Rows are range-partitioned and numbered within each partition, then offset by the group's
    cumulative row count in earlier partitions. The checkpoint fixes the partition boundaries, so
    counts and rows stay consistent even if an executor is lost between the two steps.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned = checkpointed(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    join_key = [*group_cols, "_range"]
    sizes = partitioned.groupBy(join_key).agg(
        F.count("*").alias("size"), F.max("_row").alias("last_row")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = sizes.select(
        *join_key, (cumulative_count - F.col("last_row")).alias("_shift")
    )
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(broadcast_if_small(offsets), join_key).select(
        *df.columns, row_number.alias(output_col)
    )
