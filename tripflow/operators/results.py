"""Reading result topics: complete-mode topics repeat the whole table every trigger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_result_rows(decoded: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per result key, the row with the greatest ``version`` column (a running count).

    A complete-mode topic holds one version of every row per trigger; counts only grow, so the
    row with the greatest count is the newest. One aggregation, partial before the shuffle.
    """
    values = [c for c in decoded.columns if c not in keys]
    newest = F.max_by(F.struct(*values), version)
    return decoded.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
