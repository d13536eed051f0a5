from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm.common import meeting


def test_lists_with_equal_hash_sums_are_both_kept(spark):
    hashes = spark.range(6_000).select("id", (F.xxhash64("id") % (1 << 40)).alias("h")).orderBy("id").toArrow()["h"].to_numpy()
    a, b = np.triu_indices(len(hashes), 1)
    sums = hashes[a] + hashes[b]
    order = np.argsort(sums)
    at = np.flatnonzero(np.diff(sums[order]) == 0)[0]
    one, two = order[at], order[at + 1]
    rows = [(1, int(a[one])), (1, int(b[one])), (2, int(a[two])), (2, int(b[two]))]
    listed = spark.createDataFrame(rows, "value long, doc long")
    assert {(r.value, r.doc) for r in meeting(listed, 100).collect()} == set(rows)
