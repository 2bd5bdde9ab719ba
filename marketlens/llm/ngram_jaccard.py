"""Exact Jaccard join of documents on their word shingles.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join finds every such pair:

1. Texts with equal sets collapse into one class, so copies are compared once.
2. Each class lists the first few shingles of its set, in an order shared by
   all sets that puts the most common shingles last.  Linked sets always share
   one of these.  The lists of a shingle are cut into blocks of equal set size
   and position; a pair of blocks whose sizes or positions rule out the
   threshold is skipped whole.
3. First, each set is compared only with the leader of its lists, the smallest
   set it could link with.  Sets that link with their leader take over its
   component.  Then all remaining pairs are compared, but none within a
   component: its answer is known.  A large group of near copies so costs one
   comparison for each copy, not one for each pair.

Links become component ids through connected components.

Rows without an id are returned unlinked, with a NULL component.  NULL and
blank texts have no shingles and link with nothing.  Rows that repeat an id
count as one document.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hash_filters import hash_filter, may_hold
from marketlens.llm.text_arrays import mix, shingle_hashes, text_pieces, words_of
from marketlens.operators.graph import connected_components
from marketlens.session import checkpoint_root

# Bits of the parity sketch of a set, as a power of two.
SKETCH_POWER = 11
SKETCH_BITS = 1 << SKETCH_POWER
SKETCH_LONGS = SKETCH_BITS // 64
# A shingle in this share of the texts, or more, goes last in the shared order.
COMMON_SHARE = 0.0002
PAIRS_AT_ONCE = 500_000
# Shingles counted together to find common ones; more of them need more memory.
COUNTED_AT_ONCE = 4_000_000


def _lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def common_shingles(texts: DataFrame, words: int, share: float = COMMON_SHARE) -> np.ndarray:
    """Hashes of the shingles that many texts hold, rarest first.

    Tasks report the shingles that stand out among the texts they hold
    together; the sums over all tasks decide.  At most ``2 / share`` times the
    average set size of shingles can pass, whatever the number of texts.
    """

    def often(kept: list[np.ndarray], texts_here: int) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(kept), return_counts=True)
        many = counts >= max(2, share * texts_here)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(hashes[many].view(np.int64), 0)),
                pa.array(np.append(counts[many], 0)),
                pa.array(np.append(np.zeros(many.sum(), dtype=np.int64), texts_here)),
            ],
            ["shingle", "n", "texts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, texts_here = [], 0
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                kept.append(shingle_hashes(words_of(piece), words)[0])
                texts_here += len(piece.rows)
                if sum(map(len, kept)) > COUNTED_AT_ONCE:
                    yield often(kept, texts_here)
                    kept, texts_here = [], 0
        if kept:
            yield often(kept, texts_here)

    # Shingle 0 carries the number of texts.
    sums = (
        texts.select("text")
        .mapInArrow(count, "shingle long, n long, texts long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
        .checkpoint()
    )
    total = sums.agg(F.max("texts")).first()[0] or 0
    found = sums.where((F.col("n") >= F.lit(share * total / 2)) & (F.col("n") > 2)).toPandas()
    return found.sort_values(["n", "shingle"])["shingle"].to_numpy(dtype=np.int64).view(np.uint64)


def shingle_sets(texts: DataFrame, words: int, threshold: float, common: np.ndarray) -> DataFrame:
    """One row per text: set size, digest of the set, parity sketch, and the shingles to index.

    ``common`` gives the shingles that come last in the shared order.
    """
    spark = texts.sparkSession
    ranks = np.argsort(common, kind="stable")
    last = spark.sparkContext.broadcast((common[ranks], ranks + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = last.value
        for batch in batches:
            ids = batch.column(0)
            for piece in text_pieces(batch.column(1)):
                hashes, first = shingle_hashes(words_of(piece), words)
                size = np.diff(first)
                own = np.repeat(np.arange(len(size)), size)
                digest = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
                np.cumsum(hashes, out=digest[0, 1:])
                np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), out=digest[1, 1:])
                digest = digest[:, first[1:]] - digest[:, first[:-1]]
                bits = np.bincount(
                    own * SKETCH_BITS + (hashes >> np.uint64(64 - SKETCH_POWER)).astype(np.int64),
                    minlength=len(size) * SKETCH_BITS,
                )
                sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    weight = np.where(known[at] == hashes, rank[at], 0)
                    moved = np.lexsort((weight, own))
                    hashes = hashes[moved]
                need = np.ceil(threshold * size - 1e-9).astype(np.int64)
                listed = np.where(size > 0, size - need + 1, 0)
                place = np.arange(len(hashes)) - first[:-1][own]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(int(piece.rows[0]), len(piece.rows)),
                        pa.array(size),
                        pa.array(digest[0].view(np.int64)),
                        pa.array(digest[1].view(np.int64)),
                        _lists(np.arange(len(size) + 1) * SKETCH_LONGS, sketch),
                        _lists(np.append(0, np.cumsum(listed)), hashes[place < listed[own]].view(np.int64)),
                    ],
                    ["id", "n", "digest", "digest2", "sketch", "listed"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        describe,
        f"id {kind}, n long, digest long, digest2 long, sketch array<long>, listed array<long>",
    )


def _can_link(n: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Whether sets can reach the threshold if these places hold the first shingle they share.

    Every pair that links has such a shingle in the lists, so it is found there.
    """
    least = np.ceil(threshold / (1 + threshold) * (n[left] + n[right]) - 1e-9)
    return np.minimum(n[left] - place[left], n[right] - place[right]) >= least


def _leader_pairs(rows: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Each set with the leader of its list, the set with the fewest rare shingles before this one.

    In a group of near copies, that is the text the others derive from.
    """
    shingle, n, place, ids, _ = rows
    order = np.lexsort((ids, n, place, shingle))
    first = np.append(True, shingle[order[1:]] != shingle[order[:-1]])
    leader = np.empty(len(ids), dtype=np.int64)
    leader[order] = order[first][np.cumsum(first) - 1]
    every = np.arange(len(ids))
    near = np.minimum(n, n[leader]) >= threshold * np.maximum(n, n[leader]) - 1e-9
    fits = near & (ids[leader] != ids) & _can_link(n, place, leader, every, threshold)
    yield np.stack([ids[leader], ids])[:, fits]


def _open_pairs(rows: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """All pairs of different components that may link, found by blocks of equal size and place."""
    shingle, n, place, ids, label = rows
    lists = np.append(np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])), len(shingle))
    one_label = np.minimum.reduceat(label, lists[:-1]) == np.maximum.reduceat(label, lists[:-1])
    rows = rows[:, ~np.repeat(one_label, np.diff(lists))]
    if not rows.shape[1]:
        return
    rows = rows[:, np.lexsort((rows[4], rows[2], rows[1], rows[0]))]
    shingle, n, place, ids, label = rows
    fresh = np.ones(len(shingle), dtype=bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (n[1:] != n[:-1]) | (place[1:] != place[:-1])
    head = np.flatnonzero(fresh)
    count = np.diff(np.append(head, len(shingle)))
    shingle, n, place = shingle[head], n[head], place[head]
    # Each set's block and component in one number, which ascends with the rows.
    names, own = np.unique(label, return_inverse=True)
    code = np.repeat(np.arange(len(head)), count) * len(names) + own
    left = np.arange(len(head))
    for step in range(len(head)):
        left = left[left + step < len(head)]
        left = left[(shingle[left] == shingle[left + step]) & (n[left] >= threshold * n[left + step] - 1e-9)]
        if not len(left):
            return
        fits = left[_can_link(n, place, left, left + step, threshold)]
        a = np.repeat(head[fits] - np.cumsum(count[fits]) + count[fits], count[fits]) + np.arange(count[fits].sum())
        block = np.repeat(fits + step, count[fits])
        # A set meets all of the other block but those of its own component.
        begin, end = (np.searchsorted(code, block * len(names) + own[a], side) for side in ("left", "right"))
        made = count[block] - (end - begin)
        ends = np.cumsum(made)
        at = 0
        while at < len(a):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE)))
            part = np.repeat(np.arange(at, to), made[at:to])
            b = head[block[part]] + np.arange(len(part)) + before - (ends - made)[part]
            b += np.where(b >= begin[part], (end - begin)[part], 0)
            keep = (a[part] < b) | (step > 0)
            yield np.stack([ids[a[part][keep]], ids[b[keep]]])
            at = to


def candidate_pairs(sets: DataFrame, threshold: float, leaders: bool) -> DataFrame:
    """Distinct pairs ``(a, b)`` of sets that may link by what they list.

    ``sets`` has ``(id, n, listed, label)``.  With ``leaders``, each set is
    paired with leaders only; else all pairs whose labels differ are found.
    """
    find = _leader_pairs if leaders else _open_pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((5, 0), dtype=np.int64)
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(5)])
            rows = np.concatenate([rest, rows], axis=1)
            # The last list may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rest = rows[:, whole:]
            yield from send(rows[:, :whole])
        yield from send(rest)

    def send(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        single = np.append(True, rows[0, 1:] != rows[0, :-1]) & np.append(rows[0, 1:] != rows[0, :-1], True)
        rows = rows[:, ~single]
        for pairs in find(rows, threshold) if rows.shape[1] else ():
            if pairs.shape[1]:
                pairs = np.unique(np.sort(pairs, axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    listed = sets.select(F.posexplode("listed").alias("place", "shingle"), "n", "id", "label")
    return (
        listed.select("shingle", "n", F.col("place").cast("long").alias("place"), "id", "label")
        .repartition("shingle")
        .sortWithinPartitions("shingle", "n", "place")
        .mapInArrow(run, "a long, b long")
        .where("a != b")
        .distinct()
    )


def _least_overlap(threshold: float) -> F.Column:
    return F.ceil(F.lit(threshold / (1 + threshold)) * (F.col("n_a") + F.col("n_b")) - F.lit(1e-9))


def _overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``overlap``, the number of shingles the two sets of a pair share."""
    a = members.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    b = members.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b")).cast("long")
    return pairs.join(a, "a").join(b, "b").withColumn("overlap", shared).drop("_a", "_b")


def _members(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Whole shingle sets ``(id, shingles)`` of the given ids, and of few others.

    A filter that grows with the ids picks the texts where they lie, so none are shuffled.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64("id"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(2).to_numpy().view(np.uint64))))
            for piece in text_pieces(batch.column(1)):
                hashes, first = shingle_hashes(words_of(piece), words)
                own = batch.column(0).slice(int(piece.rows[0]), len(piece.rows))
                yield pa.RecordBatch.from_arrays([own, _lists(first, hashes.view(np.int64))], ["id", "shingles"])

    return (
        texts.where(F.col("id").isNotNull())
        .select("id", "text", F.xxhash64("id"))
        .mapInArrow(build, "id long, shingles array<long>")
    )


def compare_sets(pairs: DataFrame, texts: DataFrame, sets: DataFrame, words: int, threshold: float) -> DataFrame:
    """The distinct pairs ``(a, b)`` whose sets reach the threshold."""
    sides = sets.select("id", "n", "sketch")
    a = sides.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("_a"))
    b = sides.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("_b"))
    # Sets that differ in d shingles have sketches that differ in d bits at most.
    apart = sum(
        (F.bit_count(F.col("_a")[k].bitwiseXOR(F.col("_b")[k])) for k in range(SKETCH_LONGS)), F.lit(0)
    )
    need = _least_overlap(threshold)
    close = (
        pairs.join(a, "a")
        .join(b, "b")
        .where(apart <= F.col("n_a") + F.col("n_b") - 2 * need)
        .select("a", "b", "n_a", "n_b")
        .checkpoint()
    )
    ids = close.select(F.col("a").alias("id")).union(close.select("b")).distinct()
    return _overlaps(close, _members(texts, ids, words)).where(F.col("overlap") >= need).select("a", "b").distinct()


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return connected_components(ends, edges)


def jaccard_links(texts: DataFrame, sets: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect all classes whose sets reach the threshold.

    ``sets`` has one row per class, under the id of one of its texts.  Links
    within a component that others already connect are left out.
    """
    alone = sets.withColumn("label", F.col("id"))
    led = compare_sets(candidate_pairs(alone, threshold, leaders=True), texts, sets, words, threshold).checkpoint()
    known = _components(led).select("id", F.col("label").alias("_label"))
    labelled = sets.join(known, "id", "left").withColumn("label", F.coalesce("_label", "id"))
    rest = compare_sets(candidate_pairs(labelled, threshold, leaders=False), texts, sets, words, threshold)
    return led.unionByName(rest)


def link_documents(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Shingle count and component of every document.

    Returns ``(<id_column>, n_shingles, component_id, n_equal)`` with one row
    per input row.  ``component_id`` is the smallest id that links lead to,
    the document itself included.  ``n_equal`` counts the texts with the same
    set, itself included.
    ``id_column`` must hold integers.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = common_shingles(texts, words)
    described = shingle_sets(texts, words, threshold, common)
    key = ["n", "digest", "digest2"]
    usable = described.where(F.col("id").isNotNull() & (F.col("n") > 0))
    first = F.min(F.struct("id", "sketch", "listed")).alias("first")
    sets = usable.groupBy(*key).agg(first, F.count("*").alias("texts")).select(*key, "texts", "first.*").checkpoint()
    # Sketches and lists take most of the space, so they are stored for the classes only; texts are read again.
    rows = described.select("id", *key).checkpoint()
    classes = sets.select(*key, "texts", "id")
    links = jaccard_links(texts, sets, words, threshold).distinct().checkpoint()

    # An id that carries several texts joins all their classes.
    member = rows.join(classes.select(*key, F.col("id").alias("class_id")), key, "left")
    member = member.where(F.col("id").isNotNull() & F.col("class_id").isNotNull()).select("id", "class_id")
    several = member.groupBy("id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b")
    shared = member.join(several.select("id", "a"), "id").where("a < class_id").select("a", F.col("class_id").alias("b")).distinct()
    labels = _components(links.unionByName(shared)).select(F.col("id").alias("class_id"), "label")
    facts = classes.join(labels, classes["id"] == labels["class_id"], "left").select(
        *key, F.coalesce("label", "id").alias("component_id"), "texts"
    )
    return rows.select("id", *key).join(facts, key, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("texts", F.lit(1))).otherwise(1).alias("n_equal"),
    )


def one_per_component(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents with one row kept for each group of linked texts, under its smallest id.

    All rows without an id stay.  Columns are those of ``documents``.
    """
    found = link_documents(documents, words, threshold, id_column, text_column)
    dropped = found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_dropped"))
    kept = documents.join(dropped.distinct(), F.col(id_column) == F.col("_dropped"), "left_anti")
    return kept.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionByName(
        kept.where(F.col(id_column).isNull())
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose three-word shingle sets overlap by 90 percent or more, as components."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return link_documents(documents, words=3, threshold=0.9)
