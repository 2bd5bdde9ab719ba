"""Chat conversations as token ids with a loss mask.

Every part of a turn is encoded on its own, and the marks of the template are
spliced in between as reserved ids that follow the vocabulary.  So no text can
turn into a mark, however it is tokenized.  The template is:

    <s>[SYS]text[/SYS][INST]text[/INST]text</s>

for a system, a user and an assistant turn.  Any other role is written out, as
``[ROLE]role[TEXT]text[/TEXT]``.  A text that spells a mark gets a backslash
after its first sign, and one more if it has some there, so the formatted
string can be read back as well.

Turns are encoded where they lie, in parallel even within one conversation.
Then they are sorted by conversation and turn and joined in one pass, which
holds a bounded number of tokens: a very long conversation continues in
further parts.  The loss mask is the running sum of +1 where an assistant text
begins and -1 where it ends.

NULL roles and texts count as empty.  Rows with a NULL conversation form one
conversation.  Repeated rows are turns of their own; turns with the same
number are ordered by role and then by token ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# The split of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Marks of the template, in the order of their ids.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/TEXT]")
# Marks around the text of a turn; roles that are not listed are written out.
AROUND = {"assistant": ("", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]")}
# Characters encoded at once; the tokenizer can't take a longer run of white space.
SLICE = 100_000
# Tokens after which a conversation continues in a new part.
PART_TOKENS = 4_000_000

_REST = "|".join(re.escape(mark[1:]) for mark in MARKS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")


def escape(text: str) -> str:
    """Write marks inside a text so that they can't be mistaken for marks."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of a vocabulary in the ``.tiktoken`` form, with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def mark_ids(ranks: dict[bytes, int]) -> dict[str, int]:
    """Reserved ids of the marks.  The first id after the vocabulary stays free for its end-of-text token."""
    return {mark: max(ranks.values()) + 2 + k for k, mark in enumerate(MARKS)}


class Codec:
    """Encodes texts with reserved ids for the marks, and reads them back."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.marks = mark_ids(ranks)
        self.names = {k: mark for mark, k in self.marks.items()}
        self.first = min(self.names)
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.marks)

    def encode(self, text: str) -> list[int]:
        text, ids = escape(text), []
        for at in range(0, len(text), SLICE):
            ids += self.encoding.encode_ordinary(text[at : at + SLICE])
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The formatted string of some ids, marks written out."""
        return self.encoding.decode_bytes(ids.tolist()).decode()

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of a turn, and where in them its assistant text begins and ends."""
        before, after = AROUND.get(role, ("[TEXT]", "[/TEXT]"))
        ids = [] if role in AROUND else [self.marks["[ROLE]"], *self.encode(role)]
        ids += [self.marks[before]] if before else []
        begin = len(ids)
        ids += self.encode(text)
        end = len(ids) if role == "assistant" else begin
        return [*ids, self.marks[after]], begin, end

    def turns(self, ids: np.ndarray, learned: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Role, text, and text under the loss mask of each turn of a formatted conversation."""
        roles = {self.marks[after]: role for role, (_, after) in AROUND.items()}
        named, begin = "", 0
        for at in np.flatnonzero(ids >= self.first).tolist():
            mark, part = self.names[int(ids[at])], slice(begin, at)
            begin = at + 1
            if mark == "[TEXT]":
                named = unescape(self.decode(ids[part]))
            elif mark == "[/TEXT]" or int(ids[at]) in roles:
                role = roles.get(int(ids[at]), named)
                yield role, unescape(self.decode(ids[part])), unescape(self.decode(ids[part][learned[part]]))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """A list column: row i holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _joined(turns: pa.Table, started: bool, start_id: int) -> pa.RecordBatch:
    """Sorted turns as one row for each conversation; the first one may have started before."""
    names = turns["id"].to_pylist()
    ids = turns["ids"].combine_chunks()
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = ids.values.to_numpy()[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    heads = np.flatnonzero([True, *(a != b for a, b in zip(names[1:], names[:-1], strict=True))])
    # Each conversation that starts here has one id more, before its first turn.
    opened = heads[1:] if started else heads
    tokens = np.insert(tokens, offsets[opened], start_id)
    shift = np.zeros(len(names) + 1, dtype=np.int64)
    shift[opened] = 1
    offsets = offsets + np.cumsum(shift)
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.add.at(edges, offsets[:-1] + turns["begin"].to_numpy(), 1)
    np.subtract.at(edges, offsets[:-1] + turns["end"].to_numpy(), 1)
    first = offsets[heads]
    first[np.isin(heads, opened)] -= 1
    first = np.append(first, len(tokens))
    rows = [turns["id"].combine_chunks().take(pa.array(heads)), _lists(tokens, first), _lists(np.cumsum(edges)[:-1] > 0, first)]
    return pa.RecordBatch.from_arrays(rows, ["id", "ids", "learned"])


def format_conversations(
    conversations: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Token ids and loss mask of every conversation: ``(<id_column>, part, ids, learned)``.

    ``conversations`` has one row for each turn.  Parts of a conversation are
    numbered from 0, and nearly all have one; they end between turns and follow
    each other in one partition.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            found = [
                codec.turn(role.as_py() or "", text.as_py() or "")
                for role, text in zip(batch.column(2), batch.column(3), strict=True)
            ]
            first = np.append(0, np.cumsum([len(ids) for ids, _, _ in found]))
            tokens = np.fromiter(chain.from_iterable(ids for ids, _, _ in found), dtype=np.int32, count=int(first[-1]))
            spans = [pa.array([turn[k] for turn in found], pa.int32()) for k in (1, 2)]
            columns = [batch.column(0), batch.column(1), batch.column(2), _lists(tokens, first), *spans]
            yield pa.RecordBatch.from_arrays(columns, ["id", "turn", "role", "ids", "begin", "end"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_id = mark_ids(shared.value)["<s>"]
        # Turns of the conversation at hand, the number of its next part, and its id if it has parts already.
        rest, part, begun = None, 0, None

        def write(turns: pa.Table) -> pa.RecordBatch:
            rows = _joined(turns, part > 0, start_id)
            parts = np.zeros(len(rows), dtype=np.int32)
            parts[0] = part
            return rows.add_column(1, "part", pa.array(parts))

        for batch in filter(len, batches):
            turns = pa.Table.from_batches([batch]).select(["id", "ids", "begin", "end"])
            turns = pa.concat_tables([rest, turns]) if rest else turns
            names = turns["id"].to_pylist()
            if part and names[0] != begun:
                part = 0
            last = len(names) - 1
            while last and names[last - 1] == names[-1]:
                last -= 1
            if last:
                yield write(turns.slice(0, last))
                part = 0
            rest = turns.slice(last)
            if pc.sum(pc.list_value_length(rest["ids"])).as_py() > part_tokens:
                yield write(rest)
                rest, part, begun = None, part + 1, names[-1]
        if rest:
            yield write(rest)

    columns = zip((id_column, turn_column, role_column, text_column), ("id", "turn", "role", "text"), strict=True)
    rows = conversations.select(*[F.col(given).alias(name) for given, name in columns])
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "turn")}
    encoded = rows.mapInArrow(
        encode, f"id {kinds['id']}, turn {kinds['turn']}, role string, ids array<int>, begin int, end int"
    )
    ordered = encoded.repartition("id").sortWithinPartitions("id", "turn", "role", "ids")
    formatted = ordered.mapInArrow(join, f"id {kinds['id']}, part int, ids array<int>, learned array<boolean>")
    return formatted.withColumnRenamed("id", id_column)


def digest_conversations(formatted: DataFrame, ranks: dict[bytes, int], id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and digest what they hold, one row for each.

    ``turns_sha256`` covers role, line feed, text and line feed of all turns;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask;
    ``formatted_chars`` is the length of the formatted string.  ``formatted``
    comes from :func:`format_conversations`, in its order.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        open_row, done = None, []
        for batch in batches:
            for row, part in enumerate(batch.column(1).to_pylist()):
                if not part:
                    done += [open_row] if open_row else []
                    open_row = [batch.column(0)[row].as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(2)[row].values.to_numpy()
                learned = batch.column(3)[row].values.to_numpy(zero_copy_only=False)
                for role, text, loss in codec.turns(ids, learned):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{text}\n".encode())
                    open_row[3] += len(loss)
                    open_row[4].update(loss.encode())
                open_row[5] += len(codec.decode(ids))
            if done:
                yield _digests(done, kind)
                done = []
        if open_row:
            yield _digests([open_row], kind)

    kind = to_arrow_type(formatted.schema[id_column].dataType)
    schema = (
        f"id {formatted.schema[id_column].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    rows = formatted.select(F.col(id_column).alias("id"), "part", "ids", "learned")
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", id_column)


def _digests(rows: list[list], kind: pa.DataType) -> pa.RecordBatch:
    """Finished digests as a batch."""
    names, turns, texts, chars, losses, total = zip(*rows, strict=True)
    columns = [
        pa.array(names, kind),
        pa.array(turns, pa.int64()),
        pa.array([x.hexdigest() for x in texts]),
        pa.array(chars, pa.int64()),
        pa.array([x.hexdigest() for x in losses]),
        pa.array(total, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def vocabulary_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The 50,000-symbol byte-level vocabulary in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
