"""Previous and next rows per key in time order, without one task per key.

A plain ``lag``/``lead`` window partitioned by key sends all rows of a key to
one task; a key that holds a large share of the data then becomes one huge
task.  Keys with very many rows are therefore cut into time buckets: their
window is partitioned by (key, bucket), and the neighbours across bucket
boundaries come from a per-bucket summary (one row per key and bucket: its
first and last row).  All other keys need one window and no summary, so whole
rows are shuffled once.  The result equals an unbucketed ``lag``/``lead`` over
(key, order columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that a single task may sort; keys with more are cut into time buckets.
KEY_ROWS = 100_000


def with_neighbors(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    bucket: str = "day",
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` and ``has_prev`` / ``has_next`` per key.

    Rows of one key are ordered by (``time_col``, ``tiebreak``); both must be
    non-NULL and together unique within a key.  ``bucket`` is a
    ``date_trunc`` unit that splits the timeline of a key with more than
    ``KEY_ROWS`` rows into independent tasks.
    """
    cols = list(dict.fromkeys([*prev_cols, *next_cols]))
    order = [F.col(time_col), F.col(tiebreak)]
    b = "_bucket"
    crowded = df.groupBy(F.col(key).alias("_crowded")).agg(F.count("*").alias("_n")).where(F.col("_n") > KEY_ROWS)
    marked = df.join(F.broadcast(crowded.select("_crowded")), F.col(key) == F.col("_crowded"), "left")
    marked = marked.withColumn(b, F.when(F.col("_crowded").isNotNull(), F.date_trunc(bucket, F.col(time_col)))).drop("_crowded")
    inner = Window.partitionBy(key, b).orderBy(*order)
    rows = marked.withColumns(
        {
            "_pos": F.row_number().over(inner),
            "_is_last": F.lead(F.lit(1)).over(inner).isNull(),
            **{f"_ip_{c}": F.lag(F.col(c)).over(inner) for c in prev_cols},
            **{f"_in_{c}": F.lead(F.col(c)).over(inner) for c in next_cols},
        }
    )
    point = F.struct(*[F.col(time_col).alias("t"), F.col(tiebreak).alias("k")], *[F.col(c) for c in cols])
    summary = marked.where(F.col(b).isNotNull()).groupBy(key, b).agg(
        F.min(point).alias("_first"), F.max(point).alias("_last")
    )
    across = Window.partitionBy(key).orderBy(b)
    summary = summary.select(
        F.col(key).alias("_key"),
        F.col(b).alias("_b"),
        F.lag("_last").over(across).alias("_prev_last"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    joined = rows.join(
        summary, (rows[key] == summary["_key"]) & (rows[b] == summary["_b"]), "left"
    )
    first = F.col("_pos") == F.lit(1)
    last = F.col("_is_last")
    out = joined.withColumns(
        {
            "has_prev": ~first | F.col("_prev_last").isNotNull(),
            "has_next": ~last | F.col("_next_first").isNotNull(),
            **{
                f"prev_{c}": F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_ip_{c}"))
                for c in prev_cols
            },
            **{
                f"next_{c}": F.when(last, F.col("_next_first")[c]).otherwise(F.col(f"_in_{c}"))
                for c in next_cols
            },
        }
    )
    helpers = ["_bucket", "_pos", "_is_last", "_key", "_b", "_prev_last", "_next_first"]
    helpers += [f"_ip_{c}" for c in prev_cols] + [f"_in_{c}" for c in next_cols]
    return out.drop(*helpers)
