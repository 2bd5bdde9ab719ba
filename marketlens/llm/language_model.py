"""Log probabilities of texts under a hashed maximum-entropy model with word sequences.

The model predicts each word from the words before it, in two factors, so that
no sum runs over the vocabulary: its class, and then the word within its class.

- A maximum-entropy model gives the class, by a softmax over features of the
  previous word's class, and of it together with the class a word earlier.  The
  texts only enter it as counts of class triples, a table of fixed size.  It is
  split by the previous class, and each part is fitted by gradient steps in a
  task of its own, over all training texts at once.
- The word within its class follows by its smoothed count.

Counts of the actual words then correct the estimate: how often the word came
right after the same word, and right after the same two words.  A context moves the estimate the more, the more often it was
seen.  How much is chosen by the likelihood of the training texts, each word
left out of the counts that predict it.

The most frequent words are classes of their own; all others share a class
with the words that end alike.  Texts are packed into groups where they lie.
Sequence counts are a table that grows with the corpus, split by hash into
shares of bounded size.  Each group asks each share for the counts of its
distinct sequences, so a common sequence is no burden to any task.  Questions
and answers are sorted, cut to what tells the hashes apart, and compressed.

Tokens are words in which A to Z are lower-cased, then one end for each text.
NULL texts count as empty.  Texts of any length are read whole.  Rows whose id
has a CRC-32 divisible by ten are held out from training; so are rows without
an id.  Repeated rows are scored each, and count each time in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import Texts, mix, text_pieces, words_of
from marketlens.session import checkpoint_root

END = np.uint64(0x2545F4914F6CDD1D)
CLASSES = 256
# Words with a class of their own, the end included.
OWN_CLASS = 112
# The class before the first word of a text.
START = CLASSES
# Gradient steps for each part of the class model, and how many times a feature must be seen to count half.
STEPS = 20
PRIOR = 4.0
# A word enters the search for frequent words if it makes up this share of a group.
FREQUENT = 1 / 4096
# Bytes of the texts that ask for counts together, and of those whose sequences would fill one share.
GROUP_BYTES = 6_000_000
SHARE_BYTES = 8_000_000
# Bits of a hash that name a word or a longer sequence within its share; 1 in 1,000 of a full share's sequences meets another.
WORD_BITS, SEQUENCE_BITS = 64, 32
# Times a context must be seen to weigh as much as the estimate it corrects; the likeliest is taken.
STRENGTHS = (1.0, 8.0, 64.0, 512.0, 4096.0, 1e6)


class Vocabulary(NamedTuple):
    """Words with a class of their own, by hash, and their classes."""

    hashes: np.ndarray
    own_class: np.ndarray


class Tokens(NamedTuple):
    """Tokens of some texts: hash, class, and text."""

    hashes: np.ndarray
    classes: np.ndarray
    text: np.ndarray


def read_tokens(texts: Texts, vocabulary: Vocabulary | None = None) -> Tokens:
    """Words of all texts, each text followed by its end."""
    words = words_of(texts)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count + 1)
    ends = np.cumsum(count + 1) - 1
    is_word = np.ones(len(text), dtype=bool)
    is_word[ends] = False
    hashes = np.full(len(text), END)
    hashes[is_word] = words.hashes
    if vocabulary is None:
        return Tokens(hashes, hashes, text)
    at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
    # Words that end in the same two bytes share a class.
    last = texts.data[words.end - 1].astype(np.uint64) << np.uint64(8) | texts.data[np.maximum(words.end - 2, words.start)]
    classes = np.zeros(len(text), dtype=np.int64)
    classes[is_word] = OWN_CLASS + (mix(last) % np.uint64(CLASSES - OWN_CLASS)).astype(np.int64)
    return Tokens(hashes, np.where(vocabulary.hashes[at] == hashes, vocabulary.own_class[at], classes), text)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; byte by byte of all of them, since the high bytes are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`squeeze` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_texts(texts: DataFrame) -> DataFrame:
    """Groups of texts where they lie: ``(slot, ids, trains, sizes, data, often, times)``.

    ``texts`` has ``id``, ``text`` and ``train``.  ``often`` and ``times`` are
    the frequent words of the group's training texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = TaskContext.get().partitionId() << 32
        for batch in batches:
            trains = batch.column(2).to_numpy(zero_copy_only=False)
            for piece in text_pieces(batch.column(1), GROUP_BYTES):
                tokens = read_tokens(piece)
                hashes, n = np.unique(tokens.hashes[trains[piece.rows][tokens.text]], return_counts=True)
                many = n >= FREQUENT * n.sum()
                lists = [batch.column(0).take(pa.array(piece.rows)), pa.array(trains[piece.rows]), pa.array(np.diff(piece.start))]
                data = zstandard.ZstdCompressor(level=6).compress(piece.data.tobytes())
                columns = [pa.array([slot]), *map(_one_list, lists), pa.array([data], pa.binary())]
                columns += [_one_list(pa.array(x)) for x in (hashes[many].view(np.int64), n[many])]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "ids", "trains", "sizes", "data", "often", "times"])
                slot += 1

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "train").mapInArrow(
        pack,
        f"slot long, ids array<{kind}>, trains array<boolean>, sizes array<long>, data binary, often array<long>, times array<long>",
    )


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _group_tokens(row: dict[str, pa.Scalar], vocabulary: Vocabulary | None = None) -> tuple[Tokens, np.ndarray]:
    """Tokens of a packed group, and whether each text trains the model."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"].as_buffer()), dtype=np.uint8)
    start = np.append(0, np.cumsum(row["sizes"].values.to_numpy()))
    texts = Texts(np.arange(len(start) - 1), data, start)
    return read_tokens(texts, vocabulary), row["trains"].values.to_numpy(zero_copy_only=False)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Packed groups, one by one."""
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}


def find_vocabulary(packed: DataFrame) -> Vocabulary:
    """The most frequent words of the training texts."""
    each = packed.select(F.explode(F.arrays_zip("often", "times")).alias("x")).select("x.often", "x.times")
    sums = each.groupBy("often").agg(F.sum("times").alias("n"))
    found = sums.orderBy(F.desc("n"), "often").limit(OWN_CLASS).toPandas()
    hashes = found["often"].to_numpy(dtype=np.int64).view(np.uint64)
    hashes = np.append(END, hashes[hashes != END])[:OWN_CLASS]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order)


def fit_classes(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log probabilities of classes after one previous class, for every class before that.

    ``counts`` has a row for each class two places back.  Scores are sums of a
    weight for the previous class, one for it with the class before, and the
    logarithm of the class's share ``whole``.  Each step follows the gradient
    of the likelihood and of a normal prior, scaled by how often a feature was seen.
    """
    met = np.flatnonzero(counts.any(axis=1))
    # The row after those that were met stands for all others, which have no weights of their own.
    known = np.vstack([counts[met], np.zeros(CLASSES)]).astype(np.float32)
    seen, after = known.sum(axis=1, keepdims=True), known.sum(axis=0)
    base = np.log(whole).astype(np.float32)
    single, pair = np.zeros(CLASSES, dtype=np.float32), np.zeros_like(known)
    for step in range(STEPS + 1):
        scores = base + single + pair
        scores -= scores.max(axis=1, keepdims=True)
        chances = np.exp(scores)
        chances /= chances.sum(axis=1, keepdims=True)
        if step < STEPS:
            expected = seen * chances
            both = expected.sum(axis=0)
            single += (after - both - single) / (np.maximum(after, both) + 1)
            pair += (known - expected - PRIOR * pair) / (np.maximum(known, expected) + PRIOR)
    logs = np.tile(np.log(chances[-1]), (len(counts), 1))
    logs[met] = np.log(chances[:-1])
    return logs


def train(packed: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities by (previous class, class before it, class), and the counts of all classes."""
    shared = packed.sparkSession.sparkContext.broadcast(vocabulary)
    shape = (CLASSES + 1, CLASSES + 1, CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, dtype=np.int32)
        for row in _groups(batches):
            tokens, trains = _group_tokens(row, shared.value)
            a, b = (_before(tokens, tokens.classes, k, START) for k in (1, 2))
            cells = (a * shape[1] + b) * CLASSES + tokens.classes
            np.add.at(table.reshape(-1), cells[trains[tokens.text]], 1)
        for a in np.flatnonzero(table.any(axis=(1, 2))).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([a]), pa.array([squeeze(table[a].ravel())])], ["a", "counts"])

    def add(table: pa.Table) -> np.ndarray:
        sums = np.zeros(shape[1:])
        for part in table.column("counts"):
            sums += expand(part.as_py(), np.int32).reshape(shape[1:])
        return sums

    def count_classes(table: pa.Table) -> pa.Table:
        return pa.table([pa.array([add(table).sum(axis=0)])], ["n"])

    parts = packed.select("data", "sizes", "trains").mapInArrow(count, "a long, counts binary").checkpoint()
    each = parts.groupBy("a").applyInArrow(count_classes, "n array<double>").toPandas()["n"]
    classes = np.sum([*each, np.zeros(CLASSES)], axis=0)
    whole = (classes + 1) / (classes + 1).sum()

    def fit(table: pa.Table) -> pa.Table:
        logs = fit_classes(add(table), whole).astype(np.float16)
        return pa.table([table["a"][:1], pa.array([logs.tobytes()])], ["a", "logs"])

    logs = np.tile(np.log(whole).astype(np.float16), (*shape[:2], 1))
    for row in parts.groupBy("a").applyInArrow(fit, "a long, logs binary").toLocalIterator():
        logs[row["a"]] = np.frombuffer(row["logs"], dtype=np.float16).reshape(shape[1:])
    return logs, classes


def _before(tokens: Tokens, values: np.ndarray, k: int, start: np.ndarray | np.uint64) -> np.ndarray:
    """The value ``k`` tokens earlier in the same text, or ``start`` where the text has none."""
    out = np.full(len(values), start, dtype=values.dtype)
    out[k:] = np.where(tokens.text[k:] == tokens.text[:-k], values[:-k], start)
    return out


def _sequences(tokens: Tokens) -> np.ndarray:
    """Hashes of the pair and the triple that end at each token, one row each."""
    a, b = (_before(tokens, tokens.hashes, k, END + np.uint64(k)) for k in (1, 2))
    pair = mix(tokens.hashes + mix(a ^ np.uint64(1)))
    return np.stack([pair, mix(pair + mix(b ^ np.uint64(3)))])


class Asked(NamedTuple):
    """Distinct hashes of a group of texts by share, and where each token's hash is among them."""

    hashes: np.ndarray
    first: np.ndarray
    where: np.ndarray


def _by_share(hashes: np.ndarray, shares: int, bits: int) -> Asked:
    """Distinct hashes, each cut to ``bits`` bits, in the order of their shares."""
    # The top bits choose the share, the low ones name the hash within it.
    share = ((hashes >> np.uint64(40)) % np.uint64(shares)).astype(np.int64)
    if bits < 64:
        hashes = hashes & np.uint64((1 << bits) - 1) | share.astype(np.uint64) << np.uint64(bits)
        hashes, where = np.unique(hashes, return_inverse=True)
        share = (hashes >> np.uint64(bits)).astype(np.int64)
        hashes &= np.uint64((1 << bits) - 1)
    else:
        hashes, at, where = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(share[at], kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        hashes, share, where = hashes[order], share[at][order], place[where]
    return Asked(hashes, np.searchsorted(share, np.arange(shares + 1)), where)


def _questions(tokens: Tokens, shares: int) -> list[tuple[int, Asked]]:
    """What a group asks for: its words, and its longer sequences."""
    return [
        (WORD_BITS, _by_share(tokens.hashes, shares, WORD_BITS)),
        (SEQUENCE_BITS, _by_share(_sequences(tokens).ravel(), shares, SEQUENCE_BITS)),
    ]


def sequence_counts(packed: DataFrame, shares: int) -> DataFrame:
    """Counts in the training texts of all that each group of texts holds.

    Returns ``(slot, size, share, counts, fresh)``: the counts of the distinct
    hashes of a group in one share, in ascending order.  ``fresh`` sums up to
    the number of distinct training words.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _groups(batches):
            tokens, trains = _group_tokens(row)
            trains, rows = trains.astype(np.float64)[tokens.text], []
            for size, asked in _questions(tokens, shares):
                kind = np.uint64 if size == WORD_BITS else np.uint32
                times = np.bincount(asked.where, np.tile(trains, len(asked.where) // len(trains))).astype(np.uint32)
                for share in np.flatnonzero(np.diff(asked.first)).tolist():
                    part = slice(asked.first[share], asked.first[share + 1])
                    steps = np.diff(asked.hashes[part].astype(kind), prepend=kind(0))
                    rows.append((row["slot"].as_py(), size, share, squeeze(steps), squeeze(times[part])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["slot", "size", "share", "names", "times"])

    def answer(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        kind = np.uint64 if size == WORD_BITS else np.uint32
        names = [np.cumsum(expand(x.as_py(), kind), dtype=kind) for x in table.column("names")]
        times = np.concatenate([expand(x.as_py(), np.uint32) for x in table.column("times")])
        _, where = np.unique(np.concatenate(names), return_inverse=True)
        sums = np.bincount(where, times).astype(np.int64)
        counts = np.split(sums[where], np.cumsum([len(x) for x in names])[:-1])
        fresh = np.zeros(len(names), dtype=np.int64)
        fresh[0] = (sums > 0).sum() if size == WORD_BITS else 0
        kept = [table.column(c) for c in ("slot", "size", "share")]
        return pa.table([*kept, pa.array([squeeze(c) for c in counts]), pa.array(fresh)], names=answered)

    answered = ["slot", "size", "share", "counts", "fresh"]
    asked = packed.select("slot", "sizes", "data", "trains").mapInArrow(
        ask, "slot long, size long, share long, names binary, times binary"
    )
    return asked.groupBy("size", "share").applyInArrow(
        answer, "slot long, size long, share long, counts binary, fresh long"
    )


def _corrected(tokens: Tokens, estimate: np.ndarray, words: np.ndarray, seen: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """Probabilities of all tokens after the counts of their sequences, for each strength.

    ``seen`` has the counts of :func:`_sequences`, and ``own`` is 1 where a
    token is part of the counts.
    """
    # Every text has one start, so starts are as frequent as ends, and the last token is an end.
    starts = words[-1]
    contexts = (_before(tokens, words, 1, starts), _before(tokens, seen[0], 1, starts))
    out = []
    for strength in STRENGTHS:
        chance = estimate
        for count, context in zip(seen, contexts, strict=True):
            chance = (count - own + strength * chance) / (context - own + strength)
        out.append(chance)
    return out


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the model and under smoothed word counts.

    Returns ``(<id_column>, held_out, n_tokens, n_known, train_tokens,
    base_score, score)`` with one row per input row.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    given = F.col(id_column)
    train_row = F.crc32(F.coalesce(given.cast("string"), F.lit("")).cast("binary")) % 10 != 0
    texts = documents.select(given.alias("id"), F.col(text_column).alias("text"), train_row.alias("train"))
    packed = pack_texts(texts).checkpoint()
    vocabulary = find_vocabulary(packed)
    logs, classes = train(packed, vocabulary)
    total = int(classes.sum())
    shared = spark.sparkContext.broadcast((vocabulary, logs, classes))
    size = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda x, y: x + y + 1))).first()[0] or 0
    shares = 1 + size // SHARE_BYTES

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        vocabulary, logs, classes = shared.value
        row = next(_groups(table.to_batches()))
        tokens, trains = _group_tokens(row, vocabulary)
        replies = {(r["size"], r["share"]): r["counts"] for r in answers.select(["size", "share", "counts"]).to_pylist()}
        words, seen = (
            np.concatenate([expand(replies[size, k], np.int64) for k in np.flatnonzero(np.diff(asked.first)).tolist()])[
                asked.where
            ].astype(np.float64)
            for size, asked in _questions(tokens, shares)
        )
        a, b = (_before(tokens, tokens.classes, k, START) for k in (1, 2))
        # Words of a class share its tokens; a tenth more leaves room for 0.1 for each of them.
        within = np.where(tokens.classes < OWN_CLASS, 1.0, (words + 0.1) / (1.1 * classes[tokens.classes] + 0.1))
        estimate = np.exp(logs[a, b, tokens.classes].astype(np.float64)) * within
        own = trains.astype(np.float64)[tokens.text]
        n = len(trains)
        add = lambda values: np.bincount(tokens.text, values, n)
        scores = np.stack([add(np.log10(p)) for p in _corrected(tokens, estimate, words, seen.reshape(2, -1), own)], axis=1)
        fresh = np.zeros(n, dtype=np.int64)
        fresh[0] = sum(answers.column("fresh").to_pylist())
        return pa.table(
            [
                row["ids"].values,
                pa.array(trains),
                pa.array(np.bincount(tokens.text, minlength=n)),
                pa.array(add(words > 0).astype(np.int64)),
                pa.array(add(np.log10(words + 0.1))),
                pa.array(list(scores)),
                pa.array(fresh),
            ],
            names=["id", "train", "n_tokens", "n_known", "counted", "scores", "fresh"],
        )

    kind = texts.schema["id"].dataType.simpleString()
    scored = (
        packed.select("slot", "ids", "trains", "sizes", "data")
        .groupBy("slot")
        .cogroup(sequence_counts(packed, shares).groupBy("slot"))
        .applyInArrow(
            score,
            f"id {kind}, train boolean, n_tokens long, n_known long, counted double, scores array<double>, fresh long",
        )
        .checkpoint()
    )
    likelihoods = [F.sum(F.when(F.col("train"), F.col("scores")[k])) for k in range(len(STRENGTHS))]
    distinct, *likely = scored.agg(F.sum("fresh"), *likelihoods).first()
    best = int(np.argmax([x or 0.0 for x in likely]))
    whole = float(np.log10(total + 0.1 * ((distinct or 0) + 1)))
    return scored.select(
        F.col("id").alias(id_column),
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * F.lit(whole)).alias("base_score"),
        F.col("scores")[best].alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of them is held out from training."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
