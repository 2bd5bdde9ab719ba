"""Personal data in texts: fixed patterns and a semi-Markov random field.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  The random field then reads the surroundings of every digit, at sign
and value given to a word such as "password", and chooses the best cut of them
into spans and plain characters.  It
scores a span as a whole (its shape, length, neighbours and the word before
it), so it also finds what no pattern spells out, such as access tokens.

The field is trained where it is used: spans of the fixed patterns, and quoted
values after a word for a secret, label a bounded sample of surroundings.  Its
weights are a fixed-size table.  Spans that touch one from a pattern are left
to the pattern.

Offsets count code points; ends are exclusive.  NULL and empty texts hold
nothing.  Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Span = tuple[int, int, int]

KINDS = ("email", "ip", "card", "phone", "secret")
FIXED = 4
# Surroundings that train the field, and passes over them.
SAMPLE = 600
PASSES = 4
WEIGHTS = 1 << 14
# Pieces (words, signs or spaces) in a span, and in one run of the dynamic program.
MOST_PIECES = 32
RUN_PIECES = 400

NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?i)\b(?:token|secret|password|api_?key)\s*[=:]\s*[\"']([^\"'\s]{8,})[\"']")
SIGNAL = re.compile(r"[0-9@]+")
NAMED = re.compile(r"(?i)(?:token|secret|password|api_?key)[\"']?\s*[=:]\s*[\"']?([^\"'\s]+)")
SPACE = re.compile(r"\s")
PIECE = re.compile(r"[^\W_]+|\s|[\W_]")


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def _plausible(kind: int, span: str) -> bool:
    """Whether the digits of a span allow its kind: a card's check digit, a phone number's length."""
    digits = re.sub(r"[^0-9]", "", span)
    if kind == 2:
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind != 3 or 8 <= len(digits) <= 15


def fixed_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all pattern matches, by kind and place."""
    found = []
    after = 0
    at = text.find("@")
    while at >= 0:
        name = text[after:at]
        start = after + len(name.rstrip(NAME))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    found += [(2, *match.span()) for match in CARD.finditer(text) if _plausible(2, match[0])]
    found += [(3, *match.span()) for match in PHONE.finditer(text) if _plausible(3, match[0])]
    return found


def signals(text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int]]:
    """Where personal data may be: digits, at signs, and values given to the name of a secret."""
    end = len(text) if end is None else end
    named = [m.span(1) for m in NAMED.finditer(text, start, end)]
    return sorted([*(m.span() for m in SIGNAL.finditer(text, start, end)), *named])


def surroundings(text: str, reach: int = 24) -> list[tuple[int, int]]:
    """Parts of a text that lie near a signal; they begin and end at white space."""
    parts: list[list[int]] = []
    for begin, stop in signals(text):
        if parts and stop + reach <= parts[-1][1]:
            continue
        start = max(0, begin - reach)
        start = max(text.rfind(space, 0, start) for space in " \n\t") + 1
        space = SPACE.search(text, min(len(text), stop + reach))
        end = space.start() if space else len(text)
        if parts and start <= parts[-1][1]:
            parts[-1][1] = max(end, parts[-1][1])
        else:
            parts.append([start, end])
    return [(start, end) for start, end in parts]


class Cut:
    """One run of pieces with the spans that may cover them and the features of each span."""

    def __init__(self, text: str, start: int, end: int):
        self.bounds = [m.span() for m in PIECE.finditer(text, start, end)]
        words = [text[a:b] for a, b in self.bounds]
        signal = np.zeros(len(words) + 1, dtype=np.int64)
        starts = [a for a, _ in self.bounds]
        for first, last in signals(text, start, end):
            signal[bisect_right(starts, first) : bisect_left(starts, last) + 1] = 1
        signal = np.cumsum(signal)
        self.spans, features = [], []
        before = "^"
        for i, word in enumerate(words):
            if not word.isspace() and word.isprintable():
                left = words[i - 1] if i else "^"
                for j in range(i, min(i + MOST_PIECES, len(words))):
                    if "\n" in words[j]:
                        break
                    if signal[j + 1] == signal[i] or words[j].isspace():
                        continue
                    right = words[j + 1] if j + 1 < len(words) else "$"
                    self.spans.append((i, j + 1))
                    features.append(self._features(text[self.bounds[i][0] : self.bounds[j][1]], left, right, before))
            if word.isalpha():
                before = word.lower()
        self.features = np.array(features, dtype=np.int64).reshape(-1, 6)

    @staticmethod
    def _features(span: str, left: str, right: str, before: str) -> list[int]:
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
        lengths = ".".join(str(len(run)) for run in re.findall(r"[0-9]+", span)[:6])
        mixed = f"{min(len(span) // 4, 12)}{any(c.isalpha() for c in span)}{span.isalnum()}"
        left, right = ("w" if x.isalnum() else x for x in (left, right))
        names = (
            f"s{shape[:40]}",
            f"l{shape[:12]}{lengths}",
            f"m{mixed}",
            f"<{left}{mixed}",
            f">{right}{mixed}",
            f"b{before}{mixed}",
        )
        return [zlib.crc32(name.encode()) % WEIGHTS for name in names]


def _chances(cut: Cut, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind under the field, by the forward and backward sums."""
    n = len(cut.bounds)
    by_end: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (_, end) in enumerate(cut.spans):
        by_end[end].append(k)
    total = np.logaddexp.reduce(scores, axis=1)
    forward = np.zeros(n + 1)
    for end in range(1, n + 1):
        forward[end] = np.logaddexp.reduce([forward[end - 1], *(forward[cut.spans[k][0]] + total[k] for k in by_end[end])])
    backward = np.zeros(n + 1)
    by_start: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (start, _) in enumerate(cut.spans):
        by_start[start].append(k)
    for start in range(n - 1, -1, -1):
        ways = (backward[cut.spans[k][1]] + total[k] for k in by_start[start])
        backward[start] = np.logaddexp.reduce([backward[start + 1], *ways])
    spans = np.array(cut.spans)
    return np.exp(scores + (forward[spans[:, 0]] + backward[spans[:, 1]] - forward[n])[:, None])


def train(samples: list[tuple[str, list[Span]]], passes: int = PASSES) -> np.ndarray:
    """Weights ``(feature, kind)`` fitted to labelled texts by gradient steps on their likelihood."""
    weights = np.full((WEIGHTS, len(KINDS)), -0.5)
    seen = np.full(weights.shape, 1e-3)
    cuts = []
    for text, spans in samples:
        cut = Cut(text, 0, len(text))
        if not cut.spans:
            continue
        truth = np.zeros((len(cut.spans), len(KINDS)))
        place = {(cut.bounds[i][0], cut.bounds[j - 1][1]): k for k, (i, j) in enumerate(cut.spans)}
        for kind, start, end in spans:
            if (start, end) in place:
                truth[place[start, end], kind] = 1
        cuts.append((cut, truth))
    for _ in range(passes):
        for cut, truth in cuts:
            step = truth - _chances(cut, weights[cut.features].sum(axis=1))
            rows = np.repeat(step, cut.features.shape[1], axis=0)
            gradient = np.zeros_like(weights[: len(np.unique(cut.features))])
            used, where = np.unique(cut.features.ravel(), return_inverse=True)
            np.add.at(gradient, where, rows)
            seen[used] += gradient**2
            weights[used] += 0.3 * gradient / np.sqrt(seen[used])
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most likely spans of a text, chosen jointly with their kinds."""
    found = []
    for start, end in surroundings(text):
        at = start
        while at < end:
            # Very long runs are cut at white space, which few spans cross.
            stop = end
            if end - at > 4 * RUN_PIECES:
                space = text.rfind("\n", at + 1, at + 4 * RUN_PIECES)
                stop = space if space > 0 else at + 4 * RUN_PIECES
            cut = Cut(text, at, stop)
            at = stop
            if not cut.spans:
                continue
            scores = weights[cut.features].sum(axis=1)
            kind = scores.argmax(axis=1)
            best = np.zeros(len(cut.bounds) + 1)
            back: list[int] = [-1] * len(best)
            by_end: dict[int, list[int]] = {}
            for k, (_, to) in enumerate(cut.spans):
                by_end.setdefault(to, []).append(k)
            for to in range(1, len(best)):
                best[to] = best[to - 1]
                for k in by_end.get(to, ()):
                    value = best[cut.spans[k][0]] + scores[k, kind[k]]
                    if value > best[to]:
                        best[to], back[to] = value, k
            to = len(cut.bounds)
            while to > 0:
                if back[to] < 0:
                    to -= 1
                    continue
                i, j = cut.spans[back[to]]
                found.append((int(kind[back[to]]), cut.bounds[i][0], cut.bounds[j - 1][1]))
                to = i
    return found


def labelled_surroundings(documents: DataFrame, sample: int = SAMPLE) -> list[tuple[str, list[Span]]]:
    """A bounded sample of surroundings with the spans of patterns and named secrets."""
    text = F.col("text")
    rows = documents.where(text.rlike("[0-9@]") | text.rlike(NAMED.pattern)).select("text", F.xxhash64("text").alias("draw"))
    # Texts are drawn by their hashes, and only the drawn ones are fetched.
    last = rows.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    drawn = rows.where(F.col("draw") <= last).dropDuplicates(["draw"]).collect() if last is not None else []
    samples = []
    for row in sorted(drawn, key=lambda row: row["draw"]):
        spans = fixed_spans(row["text"]) + [(4, *m.span(1)) for m in SECRET.finditer(row["text"])]
        for start, end in surroundings(row["text"])[:4]:
            inside = [(kind, a - start, b - start) for kind, a, b in spans if a >= start and b <= end]
            if end - start <= RUN_PIECES:
                samples.append((row["text"][start:end], inside))
    return samples[:sample]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every row.

    Returns the id, counts of pattern matches by kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), the SHA-256 of their list (``base_sha256``), the
    list of all spans (``spans``, as ``kind:start:end``), the number that the
    random field added (``n_added``), and the number of all spans (``n_spans``).
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weights = rows.sparkSession.sparkContext.broadcast(train(labelled_surroundings(rows)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = added = []
                if SIGNAL.search(text) or NAMED.search(text):
                    base = fixed_spans(text)
                    covered = np.zeros(len(text) + 1, dtype=bool)
                    for _, start, end in base:
                        covered[start:end] = True
                    added = [
                        (kind, start, end)
                        for kind, start, end in field_spans(text, weights.value)
                        if not covered[start:end].any() and _plausible(kind, text[start:end])
                    ]
                counts = [sum(kind == k for kind, _, _ in base) for k in range(FIXED)]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                out.append((*counts, digest, _joined(base + added), len(added), len(base) + len(added)))
            columns = [pa.array(list(c)) for c in zip(*out, strict=True)]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    counts = [f"n_{kind}" for kind in KINDS[:FIXED]]
    names = ["id", *counts, "base_sha256", "spans", "n_added", "n_spans"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string, n_added long, n_spans long"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
