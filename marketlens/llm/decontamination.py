"""Benchmark passages in documents, found with spaced seeds.

A seed is a fixed mask over a few neighbouring words: it hashes some of them
and ignores the rest, so a changed word under an ignored place does not hide
a passage.  Documents and benchmark items that share a seed hash are compared
word by word around it, and count as overlapping when a run of 13 words (or
the whole item, if shorter) agrees in four words of five.

Words are compared in lower case and without punctuation.  The documents are
scanned once: a bit array of fixed size, built from the benchmark, drops
nearly all their seeds before any row is made, and only the remaining ones
are joined.  Everything is built from Spark's own functions.

Items with fewer words than a seed spans match where a document holds all
their words in a row, unchanged.  An item of one common word so matches every
document with that word; leave such items out of the benchmark.

NULL and blank texts match nothing.  Texts are read whole, however long.
Repeated rows match alike.  Only the named columns are read, so others may have
any name.  With an empty benchmark or no documents the result is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.word_places import hash_filter, may_hold, places, plain_words, ready_to_join, word

# Places of the hashed words in each mask.
MASKS = ((0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 6, 8), (0, 1, 2, 5, 7, 8))
SPAN = 9
# Words that must agree around a seed, and their share.
RUN = 13
AGREE = 0.8
REACH = RUN - SPAN


def _seed(mask: int) -> Column:
    return F.xxhash64(F.lit(mask), *[word(k) for k in MASKS[mask]])


def _whole(length: int) -> Column:
    """Hash of an item of ``length`` words, all of them; negative numbers keep it apart from the masks."""
    return F.xxhash64(F.lit(-length), *[word(k) for k in range(length)])


def benchmark_seeds(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every seed of every item, with its place, the words around it (``i-4`` to ``i12``) and the item's length.

    An item shorter than a seed has one hash, of all its words.
    """
    items = benchmark.select(F.col(id_column).alias("item_id"), plain_words(F.col(text_column)).alias("w"))
    rows = items.select("item_id", F.size("w").alias("item_length"), F.inline(places(F.col("w"), -REACH, RUN - 1)))
    seeds = F.when(word(SPAN - 1).isNotNull(), F.array(*[_seed(m) for m in range(len(MASKS))]))
    for length in range(1, SPAN):
        seeds = seeds.when((F.col("at") == 0) & (F.col("item_length") == length), F.array(_whole(length)))
    return rows.select(
        F.explode(seeds).alias("seed"),
        "item_id",
        F.col("at").alias("item_at"),
        "item_length",
        *[word(k).alias(f"i{k}") for k in range(-REACH, RUN)],
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Where documents hold benchmark passages.

    Returns ``(<id_column>, item_id, text_key, word_at, item_at, agreeing)``:
    the best run for each document and item, with the places of its seed
    counted in words.  ``text_key`` is a hash of the id and text of the row.
    """
    seeds = benchmark_seeds(benchmark, item_column, item_text_column)
    bits = hash_filter(seeds.select("seed"))
    # Lengths of items shorter than a seed: eight at most, and mostly none.
    short = [n for (n,) in seeds.where(F.col("item_length") < SPAN).select("item_length").distinct().collect()]

    # One short row per word place keeps hashing and filtering in generated code.
    text = F.col(text_column)
    rows = documents.select(
        F.col(id_column).alias("id"),
        row_key(F.col(id_column), text).alias("text_key"),
        plain_words(text).alias("w"),
    ).select("id", "text_key", F.inline(places(F.col("w"), -REACH, RUN - 1)))
    seeds_here = [_seed(m) for m in range(len(MASKS))]
    if short:
        seeds_here = [F.when(word(SPAN - 1).isNotNull(), seed) for seed in seeds_here]
        seeds_here += [F.when(word(n - 1).isNotNull(), _whole(n)) for n in short]
    hits = (
        rows.where(word(min([SPAN, *short]) - 1).isNotNull())
        .withColumn("seed", F.explode(F.array(*seeds_here)))
        .where(may_hold(bits, F.col("seed")))
    )
    equal = {
        k: F.coalesce((word(k) == F.col(f"`i{k}`")).cast("int"), F.lit(0)) for k in range(-REACH, RUN)
    }
    runs = [reduce(lambda x, y: x + y, [equal[k] for k in range(o, o + RUN)]) for o in range(-REACH, 1)]
    return (
        ready_to_join(hits).join(seeds, "seed")
        .withColumn("agreeing", F.greatest(*runs))
        .where(F.col("agreeing") >= F.lit(AGREE) * F.least(F.lit(RUN), F.col("item_length")))
        .withColumnRenamed("at", "word_at")
        .groupBy("id", "item_id", "text_key")
        .agg(F.max(F.struct("agreeing", -F.col("word_at"), -F.col("item_at"))).alias("best"))
        .select(
            F.col("id").alias(id_column),
            "item_id",
            "text_key",
            (-F.col("best.col2")).alias("word_at"),
            (-F.col("best.col3")).alias("item_at"),
            F.col("best.agreeing").alias("agreeing"),
        )
    )


def row_key(id_value: Column, text: Column) -> Column:
    """Hash that tells documents apart even where ids are NULL or repeated."""
    return F.xxhash64(id_value, text)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Documents without benchmark passages, with their own columns."""
    found = find_overlaps(documents, benchmark, id_column, text_column).select("text_key").distinct()
    return documents.join(
        found, row_key(documents[id_column], documents[text_column]) == found["text_key"], "left_anti"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the best overlap."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_overlaps(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
