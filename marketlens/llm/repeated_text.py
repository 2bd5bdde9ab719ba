"""Long repeats in a corpus, found with enhanced suffix arrays.

A repeat is a string of at least 200 bytes that starts in two or more places
of the corpus.  Suffix arrays need the strings they compare in one place, so
the corpus is first cut into groups that no repeat crosses:

1. Every window of 200 bytes names the smallest hash among its 100-byte
   strings as its anchor.  Equal windows name equal anchors, and neighbouring
   windows mostly name the same one; together they form a context.
2. Contexts whose anchor occurs once in the corpus hold no repeat.  A filter
   drops nearly all of them where the texts lie.
3. Equal contexts collapse into one with a count, and are repeats as a whole.
   Where an anchor has several distinct contexts, these come together.  Their
   suffix array holds the suffixes at which a repeat can begin: those that
   share 200 bytes with another one and follow different bytes.  A stack scan
   over the common prefixes of neighbours yields the tree of common-prefix
   intervals, and each interval with different bytes before it is a maximal
   repeat with all its occurrences, not only neighbouring ones.
   A passage that very many texts share has too many contexts for one task.
   Their windows are counted by hash instead, spread over all tasks.
4. The occurrences spread back to all copies of their contexts.

Repeats count overlapping occurrences and those within one text, and are
judged on the texts as given.  Offsets are UTF-8 bytes.  NULL texts count as
empty; texts of under 200 bytes have no repeats.  Rows that are equal in id
and text are copies of each other like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hash_filters import hash_filter, may_hold
from marketlens.llm.text_arrays import Texts, prefix_hashes, span_hashes, text_pieces
from marketlens.session import checkpoint_root

LENGTH = 200
ANCHOR = 100
WINDOWS = LENGTH - ANCHOR + 1
# Distinct contexts of one anchor that are sorted in one task; more are compared by the hashes of their windows.
SORTED_CONTEXTS = 10_000
# Bytes of contexts whose suffixes are sorted together; the contexts of one anchor stay together.
SORTED_BYTES = 3_000_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """Least or greatest value of every window of ``width`` values."""
    n = len(values)
    grid = np.full(-(-n // width) * width, fill, dtype=np.uint64)
    grid[:n] = values
    grid = grid.reshape(-1, width)
    forward = pick.accumulate(grid, axis=1).ravel()
    backward = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(backward[: n - width + 1], forward[width - 1 : n])


def contexts_of(texts: Texts) -> np.ndarray:
    """Contexts as rows (text, start, end, anchor, hash of the context, whether the anchor repeats in the text)."""
    running = prefix_hashes(texts.data)
    most = np.iinfo(np.uint64).max
    found = [np.zeros((6, 0), dtype=np.uint64)]
    for i in np.flatnonzero(np.diff(texts.start) >= LENGTH):
        begin, end = int(texts.start[i]), int(texts.start[i + 1])
        places = np.arange(begin, end - ANCHOR + 1)
        hashes = span_hashes(running, places, places + ANCHOR)
        anchor = _sliding(hashes, WINDOWS, np.minimum, most)
        # Only text that repeats itself keeps an anchor for longer; it is cut, so that contexts are short.
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        run = np.diff(np.append(first, len(anchor)))
        more = np.repeat(first, -(-run // WINDOWS))
        first = more + WINDOWS * (np.arange(len(more)) - np.searchsorted(more, more))
        last = np.append(first[1:], len(anchor)) - 1
        # Places that are the anchor of some window around them.
        around = np.concatenate([np.zeros(WINDOWS - 1, np.uint64), anchor, np.zeros(WINDOWS - 1, np.uint64)])
        named = np.sort(hashes[_sliding(around, WINDOWS, np.maximum, 0) == hashes])
        again = named[1:][named[1:] == named[:-1]]
        own = anchor[first]
        held = span_hashes(running, begin + first, begin + last + LENGTH)
        text = np.full(len(first), i)
        found.append(np.stack([x.astype(np.uint64) for x in (text, first, last + LENGTH, own, held, np.isin(own, again))]))
    return np.concatenate(found, axis=1)


def maximal_repeats(data: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of some strings as (length, places of all occurrences).

    String i is ``data[start[i]:start[i + 1]]``.  Repeats don't cross strings
    and have ``LENGTH`` bytes or more.  The bytes before a string are unknown
    and count as different from all others.
    """
    left = np.repeat(start[1:], np.diff(start)) - np.arange(len(data))
    places = np.flatnonzero(left >= LENGTH)
    hashes = span_hashes(prefix_hashes(data), places, places + LENGTH)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[start] = True
    # Suffixes with equal first bytes lie together; a class is left out if all of them go on to the left.
    order = np.argsort(hashes)
    places, hashes = places[order], hashes[order]
    before = np.where(starts[places], -1 - places, data[places - 1].astype(np.int64))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(places) else places
    if not len(first):
        return
    diverse = np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first)
    count = np.diff(np.append(first, len(places)))
    group = np.repeat(np.arange(len(first)), count)
    kept = np.repeat(diverse, count)
    suffixes, group = places[kept], group[kept]
    if not len(suffixes):
        return
    padded = np.append(data, np.zeros(2 * LENGTH, dtype=np.uint8))
    following = []
    for k in range(0, WINDOWS + 7, 8):
        eight = np.zeros(len(suffixes), dtype=np.uint64)
        for j in range(8):
            # Bytes past the end of a string count as 0, whatever follows it.
            after = np.where(LENGTH + k + j < left[suffixes], padded[suffixes + LENGTH + k + j], 0)
            eight = eight << np.uint64(8) | after.astype(np.uint64)
        following.append(eight)
    order = np.lexsort((*following[::-1], group))
    suffixes, group = suffixes[order], group[order]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.where(group[:-1] == group[1:], LENGTH, 0)
    most = np.minimum(left[a], left[b])
    going = common > 0
    while going.any():
        x, y = a[going] + common[going], b[going] + common[going]
        same = (padded[x] == padded[y]) & (common[going] < most[going])
        common[np.flatnonzero(going)[same]] += 1
        going[np.flatnonzero(going)[~same]] = False
    before = np.where(starts[suffixes], -1 - suffixes, padded[suffixes - 1].astype(np.int64))
    # Intervals of the tree are closed when the common prefix gets shorter.
    stack = [(0, 0)]
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    for i, depth in enumerate([*common.tolist(), 0]):
        low = i
        while stack[-1][0] > depth:
            length, low = stack.pop()
            if changes[i] > changes[low]:
                yield length, suffixes[low : i + 1]
        if depth > stack[-1][0]:
            stack.append((depth, low))


def _covered_parts(batch: pd.DataFrame) -> pd.DataFrame:
    """Parts of distinct contexts that repeats cover, as (anchor, context, start, end)."""
    texts = [np.frombuffer(x, dtype=np.uint8) for x in batch["bytes"]]
    start = np.append(0, np.cumsum([len(x) for x in texts]))
    data = np.concatenate(texts)
    edge = np.zeros(len(data) + 1, dtype=np.int64)
    for length, places in maximal_repeats(data, start):
        np.add.at(edge, places, 1)
        np.subtract.at(edge, places + length, 1)
    covered = np.cumsum(edge)[:-1] > 0
    first = np.append(True, ~covered[:-1]) & covered
    first[start[:-1]] = covered[start[:-1]]
    last = np.append(~covered[1:], True) & covered
    last[start[1:] - 1] = covered[start[1:] - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    own = np.searchsorted(start, first, side="right") - 1
    found = batch[["anchor", "context"]].iloc[own].reset_index(drop=True)
    return found.assign(start=first - start[own], end=last + 1 - start[own])


def _anchor_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Handle sorted contexts in runs of whole anchor groups."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        while len(batch):
            size = batch["bytes"].str.len().cumsum().to_numpy()
            changes = np.flatnonzero(np.diff(batch["anchor"].to_numpy())) + 1
            whole = changes[size[changes - 1] >= SORTED_BYTES]
            if not len(whole):
                break
            yield _covered_parts(batch.iloc[: whole[0]].reset_index(drop=True))
            batch = batch.iloc[whole[0] :].reset_index(drop=True)
        rest = batch
    if rest is not None and len(rest):
        yield _covered_parts(rest)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some contexts with its hash: ``(anchor, context, start, hash)``."""
    for batch in batches:
        texts = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in batch.column(2)]
        if not texts:
            continue
        begin = np.append(0, np.cumsum([len(x) for x in texts]))
        count = np.diff(begin) - LENGTH + 1
        own = np.repeat(np.arange(len(texts)), count)
        start = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        places = begin[own] + start
        hashes = span_hashes(prefix_hashes(np.concatenate(texts)), places, places + LENGTH)
        columns = [batch.column(0).take(pa.array(own)), batch.column(1).take(pa.array(own)), start, hashes.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "start", "hash"])


def _sorted_parts(fetched: DataFrame, schema: str) -> DataFrame:
    """Covered parts of the distinct contexts of each anchor, from their suffix array."""
    distinct = fetched.repartition("anchor").dropDuplicates(["anchor", "context"]).sortWithinPartitions("anchor")
    return distinct.mapInPandas(_anchor_groups, schema)


def repeated_parts(texts: DataFrame) -> DataFrame:
    """Parts of texts that long repeats cover: ``(key, start, end)``, which may overlap.

    ``texts`` has a number ``key`` that is equal for equal rows only, and ``text``.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                found = contexts_of(piece)
                # An anchor that repeats in its text counts twice.
                anchors, where = np.unique(found[3], return_inverse=True)
                n = np.bincount(where, weights=1 + found[5].astype(float), minlength=len(anchors)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    anchors = texts.select("text").mapInArrow(name_anchors, "anchor long, n long")
    repeated = anchors.groupBy(F.col("anchor").alias("hash")).agg(F.sum("n").alias("n")).where("n > 1")
    again = spark.sparkContext.broadcast(hash_filter(repeated.select("hash").checkpoint()))

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for piece in text_pieces(batch.column(1)):
                found = contexts_of(piece)
                found = found[:, may_hold(again.value, found[3])]
                text, start, end = found[:3].astype(np.int64)
                columns = [keys[piece.rows[text]], start, end - start, *found[3:].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], context_names)

    context_names = ["key", "at", "size", "anchor", "context", "again"]
    contexts = (
        texts.select("key", "text")
        .mapInArrow(cut_contexts, ", ".join(f"{name} long" for name in context_names))
        .checkpoint()
    )
    distinct = (
        contexts.groupBy("anchor", "context")
        .agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max("again").alias("again"))
        .checkpoint()
    )
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    mixed = mixed.where("n > 1 or again > 0").checkpoint()
    unlike = spark.sparkContext.broadcast(
        hash_filter(distinct.join(mixed, "anchor", "left_semi").select("context").checkpoint())
    )
    hot = mixed.where(F.col("n") > SORTED_CONTEXTS).select("anchor")

    def fetch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                found = contexts_of(piece)
                found = found[:, np.unique(found[4], return_index=True)[1]]
                found = found[:, may_hold(unlike.value, found[4]) & may_hold(again.value, found[3])]
                begin = piece.start[found[0].astype(np.int64)]
                bounds = (begin + found[1:3].astype(np.int64)).T.tolist()
                held = pa.array([piece.data[a:b].tobytes() for a, b in bounds], pa.binary())
                hashes = [pa.array(c) for c in found[3:5].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*hashes, held], ["anchor", "context", "bytes"])

    fetched = texts.select("text").mapInArrow(fetch_bytes, "anchor long, context long, bytes binary")
    found = "anchor long, context long, start long, end long"
    if hot.isEmpty():
        covered = _sorted_parts(fetched, found)
    else:
        # A filter may name some more anchors; each is handled as a whole either way.
        crowded = spark.sparkContext.broadcast(hash_filter(hot))
        is_hot = F.pandas_udf(lambda anchor: pd.Series(may_hold(crowded.value, anchor.to_numpy().view(np.uint64))), "boolean")
        fetched = fetched.dropDuplicates(["anchor", "context"]).withColumn("hot", is_hot("anchor")).checkpoint()
        windows = fetched.where("hot").drop("hot").mapInArrow(_windows, "anchor long, context long, start long, hash long")
        twice = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
        alike = windows.join(twice, "hash", "left_semi").withColumn("end", F.col("start") + LENGTH).drop("hash")
        covered = _sorted_parts(fetched.where("not hot").drop("hot"), found).unionByName(alike)
    copied = distinct.where("n > 1").select("anchor", "context", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    return (
        contexts.select("key", "at", "anchor", "context")
        .join(covered.unionByName(copied), ["anchor", "context"])
        .select("key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    )


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each document without the bytes that long repeats cover.

    Returns ``(<id_column>, n_bytes, n_removed, n_spans, kept_sha256, kept)``;
    ``kept`` holds the remaining bytes.
    """
    given, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(given.alias("id"), text.alias("text"), F.xxhash64(given, text).alias("key"))
    parts = repeated_parts(texts).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = value.as_py().encode()
                kept, end, removed, runs = [], 0, 0, 0
                for span in sorted(spans.as_py() or (), key=lambda x: x["start"]):
                    if span["start"] > end or not runs:
                        kept.append(data[end : span["start"]])
                        runs += 1
                        end = span["start"]
                    removed += max(0, span["end"] - end)
                    end = max(end, span["end"])
                kept.append(data[end:])
                left = b"".join(kept)
                rows.append((len(data), removed, runs, hashlib.sha256(left).hexdigest(), left))
            if rows:
                columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    joined = texts.join(parts, "key", "left").select("id", "text", "parts")
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents after strings of 200 bytes that occur twice are removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(documents).drop("kept")
