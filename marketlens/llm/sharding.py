"""Uniform shuffle of rows into shards of exact size.

The rows lie in blocks.  A communication matrix says how many rows of each
block go to each shard; drawing it from the multivariate hypergeometric
distribution makes every placement of the rows equally likely.  Each block
then permutes its rows and cuts them into runs by its row of the matrix, and
each shard permutes what it receives.

Blocks, permutations and cuts follow from a seed and the values of the rows,
so a rerun or a lost executor gives the same shards whatever the file layout.
Only one count per block reaches the driver.  No step sorts a whole shard in
one task: shards are permuted in parts.

Rows that are equal in every column are told apart only by the places they
get.  NULLs are values like any other.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

ROWS_PER_BLOCK = 50_000
# numpy draws hypergeometric counts from fewer places than this.
PLACES_AT_ONCE = 1_000_000_000
DRAWN_AT_ONCE = 1_000_000


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Random counts, one row per block and one column per shard, uniform over all placements.

    Row sums are ``block_rows``; column sums differ by one at most.
    """
    total = sum(block_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for i, rows in enumerate(block_rows):
        matrix[i] = _hypergeometric(draw, room, rows)
        room -= matrix[i]
    return matrix


def _hypergeometric(draw: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` drawn places fall in each shard, of which ``room`` is left."""
    left = int(room.sum())
    counts = np.zeros(len(room), dtype=np.int64)
    while rows and left >= PLACES_AT_ONCE:
        # Draw some places themselves, and see in which shards they lie.
        some = min(rows, DRAWN_AT_ONCE)
        places = draw.choice(left, size=some, replace=False, shuffle=False)
        counts += np.bincount(np.searchsorted(np.cumsum(room - counts), places, side="right"), minlength=len(room))
        rows, left = rows - some, left - some
    for j, own in enumerate(room - counts):
        left -= int(own)
        drawn = draw.hypergeometric(int(own), left, rows) if rows else 0
        counts[j] += drawn
        rows -= int(drawn)
    return counts


def _random_key(rows: DataFrame, seed: int, salt: int) -> Column:
    """A random 64-bit number that follows from the seed and the values of the row."""
    usable = [f.name for f in rows.schema.fields if not isinstance(f.dataType, MapType)]
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(f"`{name}`") for name in usable])


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Rows with their ``shard`` (from 0) and ``slot``, their place in the shard (from 0, without gaps).

    Shard sizes differ by one row at most.  Columns named ``shard`` or
    ``slot`` are replaced.
    """
    own = [f"`{name}`" for name in rows.columns if name not in ("shard", "slot")]
    values = rows.select(*own)
    keyed = values.select(
        F.struct(*own).alias("_row"),
        *[_random_key(values, seed, k).alias(f"_key{k}") for k in range(3)],
    )
    total = rows.count()
    blocks = max(1, -(-total // rows_per_block))
    keyed = keyed.withColumn("_block", F.pmod("_key0", F.lit(blocks)))
    sizes = sorted(keyed.groupBy("_block").count().collect())
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    cuts = np.cumsum(matrix, axis=1)
    table = rows.sparkSession.createDataFrame(
        [(r["_block"], c) for r, c in zip(sizes, cuts.tolist(), strict=True)], "_block long, _cuts array<long>"
    )

    in_block = F.row_number().over(Window.partitionBy("_block").orderBy("_key1", "_key0"))
    parts = max(1, -(-total // (shards * rows_per_block)))
    placed = (
        keyed.withColumn("_at", in_block)
        .join(table, "_block")
        .withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut < F.col("_at"))))
        .withColumn("_part", F.pmod("_key2", F.lit(parts)))
        .select("_row", "shard", "_part", "_key2", "_key1")
    )
    # A shard has as many rows in a part as its blocks send there; parts follow each other.
    in_part = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key2", "_key1"))
    if parts == 1:
        slots = placed.withColumn("slot", in_part - 1)
    else:
        before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            placed.groupBy("shard", "_part")
            .count()
            .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
        )
        slots = placed.withColumn("_at", in_part).join(starts, ["shard", "_part"])
        slots = slots.withColumn("slot", F.col("_start") + F.col("_at") - 1)
    return slots.select("_row.*", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards whose row counts are at most one apart."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return shuffle_into_shards(documents, shards=40).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
