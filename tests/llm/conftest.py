from __future__ import annotations

from collections.abc import Callable

import pytest


@pytest.fixture
def scattered(set_option: Callable[[str, str], None]) -> None:
    """Force small tables into multiple partitions and Arrow batches to simulate large inputs."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "3")
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
