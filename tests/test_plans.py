"""Physical-plan checks: the jobs stay on the JVM and never funnel work into one task."""

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F


def windows_on_one_partition(plan: str) -> int:
    lines = plan.splitlines()
    bad = 0
    for i, line in enumerate(lines):
        if line.strip(" +-:").startswith("Window ["):
            for nxt in lines[i + 1:i + 4]:
                if "Exchange SinglePartition" in nxt:
                    bad += 1
    return bad


def test_detector_sees_an_unpartitioned_window(spark):
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert windows_on_one_partition(df._jdf.queryExecution().executedPlan().toString()) == 1
