from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from daybook.llm import frames
from daybook.runtime import run_concurrently


@pytest.mark.parametrize(
    "ranges, expected",
    [
        ([(0, 6)], "_"),
        ([(0, 1), (5, 6)], "_bcde_"),
        ([(3, 4), (1, 2)], "a_c_ef"),
        ([(1, 2), (2, 3)], "a_def"),
        ([(1, 5), (2, 3), (2, 3)], "a_f"),
    ],
)
def test_replace_ranges_merges_overlapping_and_adjacent_ranges(spark, ranges, expected):
    starts, ends = (lit(list(bounds)) for bounds in zip(*ranges))
    replaced_col = frames.replace_ranges(lit(list("abcdef")), starts, ends, "_")
    assert spark.range(1).select(replaced_col).first()[0] == expected


def test_concurrent_staging_preserves_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(frames.SHUFFLE_CLEANUP_CONF_KEY)
    jobs = [lambda: frames.stage(spark.range(9).distinct(), "numbers")] * 4
    assert [df.count() for df in run_concurrently(spark, *jobs)] == [9] * 4
    assert spark.conf.get(frames.SHUFFLE_CLEANUP_CONF_KEY) == original_value
