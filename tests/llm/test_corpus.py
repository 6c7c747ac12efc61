"""Tests that `map_groups` passes complete groups regardless of Arrow batch boundaries."""

import numpy as np
import pytest

from starload.llm.corpus import map_groups
from starload.operators.frames import create_local_df
from starload.session import setting
from tests.comparison import to_multiset


@pytest.mark.parametrize("batch_rows", [1, 4, 1000])
def test_map_groups_does_not_split_or_drop_groups(spark, batch_rows):
    group_sizes = dict(enumerate([4, 4, 1, 50, 3, 8, 1, 1] * 5))
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        group_counts = map_groups(
            create_local_df(spark, zip(keys), "key bigint"),
            "key",
            lambda batch: np.unique(batch["key"].to_numpy(), return_counts=True),
            "key bigint, size bigint",
        )
        assert to_multiset(group_counts) == to_multiset(group_sizes.items())
