"""Token counts of byte-level BPE by merging whole arrays of words.

Texts are split into words by the tokenizer's pattern.  The symbols of all new
words lie in one array.  Each round looks up every neighbouring pair, finds the
lowest rank in each word, and merges all pairs of that rank at once; words
without a pair left are finished.  A merged symbol only enters pairs of higher
rank, so this gives the same tokens as merging one pair at a time.

A special token written out in a text counts as one token, which is what the
tokenizer library does by default.  NULL and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import text_pieces

# The split of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = np.iinfo(np.int64).max
# Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class Merges(NamedTuple):
    """A vocabulary: symbol of each byte, and pairs ``left << 32 | right``, sorted, with rank and result."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def read_merges(path: str) -> Merges:
    """Read a byte-level BPE vocabulary in the JSON form of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs, kind="stable")
    return Merges(
        np.array([vocabulary[letter] for letter in _byte_letters()], dtype=np.int64),
        pairs[order],
        order,
        np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)[order],
        tuple(token["content"] for token in content["added_tokens"]),
    )


def merged_lengths(words: list[bytes], merges: Merges) -> np.ndarray:
    """Number of tokens of each word; words are not empty."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    symbols = merges.byte_symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    while len(symbols) > 1:
        pair = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
        known = (merges.pairs[at] == pair) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, merges.ranks[at], NEVER), NEVER)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        count = np.diff(np.append(first, len(owner)))
        best = np.repeat(np.minimum.reduceat(rank, first), count)
        chosen = (rank == best) & (best != NEVER)
        # Of overlapping pairs, as in "aaa", every other one merges, from the left.
        places = np.flatnonzero(chosen)
        if not len(places):
            break
        run = np.append(True, np.diff(places) != 1)
        step = np.arange(len(places)) - np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))
        places = places[step % 2 == 0]
        symbols[places] = merges.merged[at[places]]
        lengths -= np.bincount(owner[places], minlength=len(lengths))
        keep = best != NEVER
        keep[places + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return lengths


def count_tokens(
    documents: DataFrame,
    merges: Merges,
    limit: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, n_bytes, n_tokens, over_limit)`` for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(merges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        special = regex.compile("|".join(regex.escape(token) for token in own.special) or r"(?!)")
        split = regex.compile(SPLIT)
        known: dict[str, int] = {}
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for piece in text_pieces(texts):
                words: list[str] = []
                ends, specials = [], []
                for row in piece.rows.tolist():
                    text = texts[row].as_py() or ""
                    parts = special.split(text)
                    for part in parts:
                        words += split.findall(part)
                    ends.append(len(words))
                    specials.append(len(parts) - 1)
                coded = pa.array(words, pa.large_string()).dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(known) > REMEMBERED:
                    known.clear()
                fresh = [w for w in distinct if w not in known]
                if fresh:
                    lengths = merged_lengths([w.encode() for w in fresh], own)
                    known.update(zip(fresh, lengths.tolist(), strict=True))
                each = np.array([known[w] for w in distinct], dtype=np.int64)[coded.indices.to_numpy()]
                total = np.append(0, np.cumsum(each))
                tokens = np.diff(total[np.append(0, ends)]) + np.array(specials)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(int(piece.rows[0]), len(piece.rows)),
                        pa.array(np.diff(piece.start)),
                        pa.array(tokens),
                        pa.array(tokens > limit),
                    ],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50,000-symbol byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, read_merges(os.path.join(folder, "byte_bpe_50k.json")))
