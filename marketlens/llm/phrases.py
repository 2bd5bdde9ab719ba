"""Phrases of a corpus whose words occur together more often than their parts suggest.

A phrase is a run of two to five words within one piece of a text; pieces end
at punctuation and line breaks.  Everything is counted exactly and for each
language on its own:

1. Words are counted, then pairs of frequent words by hash, then triples of
   frequent pairs.  A phrase is only frequent if all of its pairs and triples
   are, so filters of these leave few places where a frequent phrase can begin.
2. Each task sorts the word sequences at these places and builds weighted
   automata from them, one for each range of prefixes.  An automaton is
   acyclic and grows sequence by sequence; a state is final once the sorted
   sequences have moved on, and equal states are kept once.  Its arcs carry
   words and the number of sequences that pass them.
3. Automata of the same range meet.  Their sequences come in sorted order, so
   a merge adds up the weights and holds no table of them.
4. The counts of a phrase's parts are found by composing the phrases with the
   counted phrases and words, once for heads and once for rests.

A to Z are lower-cased.  NULL texts count as empty, and a NULL language as
``und``.  Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.hash_filters import hash_filter, may_hold
from marketlens.llm.text_arrays import mix, text_pieces, words_of
from marketlens.session import checkpoint_root

LONGEST = 5
# Words that a task counts or sorts at once.
WORDS_AT_ONCE = 4_000_000

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[_BREAK] = 32


class Run(NamedTuple):
    """Words of some whole texts.

    Distinct words of a language have a sorted hash, their language and their
    bytes; ``which`` names the distinct word at each place, and ``goes_on``
    tells whether the next word is in the same piece.
    """

    keys: np.ndarray
    langs: list[str]
    words: list[bytes]
    which: np.ndarray
    goes_on: np.ndarray

    def sequences(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each place on; meaningless where the piece ends before."""
        own = self.keys[self.which]
        hashes = own
        for k in range(1, size):
            hashes = mix(hashes * np.uint64(3) + mix(np.roll(own, -k)))
        return hashes

    def frequent(self, filters: Sequence[np.ndarray]) -> np.ndarray:
        """Where a sequence begins whose parts may all be frequent.

        ``filters`` hold the frequent words, pairs and so on.  The sequences
        have as many words as there are filters, which all have to hold them.
        """
        found = may_hold(filters[0], self.keys)[self.which]
        for size, held in enumerate(filters[1:], 2):
            found = self.longer(found)
            found[found] = may_hold(held, self.sequences(size)[found])
        return found

    def longer(self, found: np.ndarray) -> np.ndarray:
        """Where two of the places ``found`` follow each other in one piece."""
        return found & np.roll(found, -1) & self.goes_on


def _lang_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """Words of batches with columns text and lang, in runs of bounded size."""
    kept, size = [], 0
    for batch in batches:
        langs = ["und" if x is None else x for x in batch.column(1).to_pylist()]
        salts = np.array([_lang_hash(x) for x in langs], dtype=np.uint64)
        for piece in text_pieces(batch.column(0)):
            words = words_of(piece._replace(data=_SPACED[piece.data]))
            text = np.repeat(piece.rows, np.diff(words.first))
            part = np.cumsum(_BREAK[piece.data])[words.start] if len(text) else text
            goes_on = np.append((text[1:] == text[:-1]) & (part[1:] == part[:-1]), np.zeros(min(1, len(text)), dtype=bool))
            keys, at, which = np.unique(mix(words.hashes + salts[text]), return_index=True, return_inverse=True)
            data = piece.data.tobytes().lower()
            bounds = zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)
            kept.append(Run(keys, [langs[k] for k in text[at].tolist()], [data[a:b] for a, b in bounds], which, goes_on))
            size += len(text)
            if size >= WORDS_AT_ONCE:
                yield _together(kept)
                kept, size = [], 0
    if size:
        yield _together(kept)


def _together(runs: list[Run]) -> Run:
    keys, at, where = np.unique(np.concatenate([run.keys for run in runs]), return_index=True, return_inverse=True)
    first = np.append(0, np.cumsum([len(run.keys) for run in runs]))
    langs, words = ([x for run in runs for x in run[k]] for k in (1, 2))
    which = np.concatenate([where[run.which + begin] for run, begin in zip(runs, first, strict=False)])
    chosen = at.tolist()
    return Run(keys, [langs[k] for k in chosen], [words[k] for k in chosen], which, np.concatenate([run.goes_on for run in runs]))


def build_automaton(sequences: Iterable[tuple[tuple[str, ...], int]]) -> list[tuple]:
    """States of the minimal automaton of distinct word sequences with weights, given in ascending order.

    A state is a tuple of arcs ``(word, weight, next state)``.  The last state is the first to read.
    """
    known: dict[tuple, int] = {(): 0}
    path: list[list[tuple]] = [[]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = tuple(path.pop())
            path[-1][-1] = (*path[-1][-1][:2], known.setdefault(state, len(known)))

    last: tuple[str, ...] = ()
    for words, weight in sequences:
        same = 0
        while same < min(len(words), len(last)) and words[same] == last[same]:
            same += 1
        close(same)
        for depth in range(same):
            word, passed, state = path[depth][-1]
            path[depth][-1] = (word, passed + weight, state)
        for word in words[same:]:
            path[-1].append((word, weight, 0))
            path.append([])
        last = words
    close(0)
    return [*known, tuple(path[0])]


def read_automaton(states: list[tuple], at: int = -1, before: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], int]]:
    """Every sequence that the given ones begin with, and how many do, in ascending order."""
    for word, weight, to in states[at]:
        yield (*before, word), weight
        yield from read_automaton(states, to, (*before, word))


def shard_automata(run: Run, filters: Sequence[np.ndarray], ranges: int) -> Iterator[tuple[int, list[tuple]]]:
    """Automata of all sequences that may begin a frequent phrase, as ``(range, states)``.

    A sequence starts with its language.  Its range is told by its first two
    words, so those that begin alike are in the same range of every run.
    """
    pairs, triples = run.frequent(filters[:2]), run.frequent(filters[:3])
    starts = np.flatnonzero(pairs)
    if not len(starts):
        return
    reached = np.full((LONGEST, len(starts)), -1)
    inside = np.ones(len(starts), dtype=bool)
    for k in range(LONGEST):
        if k > 1:
            inside[inside] = triples[starts[inside] + k - 2]
        reached[k, inside] = run.which[starts[inside] + k]
    used = np.unique(reached)
    # Words are numbered in their order, with nothing before all of them.
    ordered = sorted(used[used >= 0].tolist(), key=run.words.__getitem__)
    place = np.zeros(len(run.keys) + 1, dtype=np.int64)
    place[ordered] = np.arange(1, len(ordered) + 1)
    names = ["", *(run.words[k].decode() for k in ordered)]
    langs, lang = np.unique(np.array([run.langs[k] for k in ordered], dtype=object), return_inverse=True)
    own_range = (run.sequences(2)[starts] >> np.uint64(32)).astype(np.int64) % ranges
    rows = np.vstack([own_range, lang[place[reached[0]] - 1], place[reached]])
    rows = rows[:, np.lexsort(rows[::-1])]
    fresh = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
    counts = np.diff(np.append(fresh, rows.shape[1])).tolist()
    distinct = zip(rows[:, fresh].T.tolist(), counts, strict=True)
    for part, same in groupby(distinct, key=lambda x: x[0][0]):
        yield part, build_automaton(((langs[row[1]], *(names[k] for k in row[2:] if k)), n) for row, n in same)


def _batches(rows: Iterable[tuple], kinds: dict[str, pa.DataType], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches with the columns of ``kinds``."""
    for part in batched(rows, size):
        columns = [pa.array(c, kind) for c, kind in zip(zip(*part, strict=True), kinds.values(), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, list(kinds))


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, word, key, n)`` of texts with columns ``text`` and ``lang``; ``key`` is a hash of both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in word_runs(batches):
            n = np.bincount(run.which, minlength=len(run.keys))
            columns = [run.langs, [x.decode() for x in run.words], run.keys.view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "word", "key", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases that occur ``least`` times; ``words`` comes from :func:`count_words`."""
    spark = texts.sparkSession
    filters = [hash_filter(words.where(F.col("n") >= least).select("key"))]
    for size in (2, 3):
        counts = _count_sequences(texts, size, spark.sparkContext.broadcast(filters))
        filters = [*filters, hash_filter(counts.where(F.col("n") >= least).select("hash").checkpoint())]
    shared = spark.sparkContext.broadcast(filters)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in word_runs(batches):
            yield from _batches(shard_automata(run, shared.value, ranges), {"range": pa.int32(), "states": states}, 16)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = (x for _, same in groupby(rows, key=itemgetter("range")) for x in _frequent([row["states"] for row in same], least))
        yield from _batches(found, {"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})

    states = pa.list_(pa.list_(pa.struct([("word", pa.string()), ("weight", pa.int64()), ("to", pa.int32())])))
    automata = texts.mapInArrow(build, "range int, states array<array<struct<word:string,weight:long,to:int>>>")
    met = automata.repartition("range").sortWithinPartitions("range")
    return met.mapInArrow(unite, "lang string, phrase string, n long")


def _count_sequences(texts: DataFrame, size: int, filters: Broadcast) -> DataFrame:
    """``(hash, n)`` of all sequences of ``size`` words whose shorter parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in word_runs(batches):
            hashes, n = np.unique(run.sequences(size)[run.longer(run.frequent(filters.value))], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _frequent(automata: list[list[list[dict]]], least: int) -> Iterator[tuple[str, str, int]]:
    """Unite automata of one range and read its frequent phrases."""
    parts = [read_automaton([tuple(tuple(arc.values()) for arc in arcs) for arcs in states]) for states in automata]
    for (lang, *words), alike in groupby(heapq.merge(*parts), key=itemgetter(0)):
        n = sum(weight for _, weight in alike)
        if len(words) > 1 and n >= least:
            yield lang, " ".join(words), n


def find_phrases(
    documents: DataFrame,
    least: int = 100,
    covered_percent: int = 100,
    limit: int | None = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The strongest phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a >= least`` times is cut where it is weakest, into
    parts that occur ``l`` and ``r`` times among ``n`` words.  Its score is
    ``1000 * a * n / (l * r)``, rounded down.  Phrases inside a longer one that
    occurs at least ``covered_percent`` percent as often are left out.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    words = count_words(texts).checkpoint()
    phrases = count_phrases(texts, words, least).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = phrases.unionByName(words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n"))

    split = phrases.withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = split.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        part(F.lit(1), F.col("cut")).alias("head"),
        part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"),
    )
    of = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    known = cuts.join(of("head", "l"), ["lang", "head"]).join(of("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    # Products of three counts may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(15, 0)) * 1000 DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    weakest = known.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "total")).alias("best"))

    longer = split.where(F.size("words") > 2)
    inner = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("best.a"), F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long"))
    ranked = ranked if limit is None else ranked.where(F.col("rank") <= limit)
    return ranked.select("lang", "rank", "phrase", "best.a", "best.l", "best.r", F.col("best.total").alias("n"), "best.score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return find_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
