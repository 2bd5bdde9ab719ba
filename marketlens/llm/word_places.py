"""Word places of texts as rows, and filters of fixed size for their hashes.

A scan that hashes the words around every place of every text makes one short
row for each place.  The rows live only inside generated code: a filter drops
nearly all of them before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a hash filter, as a power of two.
FILTER_POWER = 20


def plain_words(text: Column) -> Column:
    """Words in lower case without punctuation; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def places(words: Column, first: int, last: int) -> Column:
    """An array to inline: ``at`` and the words from ``first`` to ``last`` places after it.

    Fields are named ``w0``, ``w1``, ``w-1`` and so on, and are NULL beyond
    the text.  ``words`` should be a plain column; an expression would run
    once for each field.  ``first`` is 0 or less.
    """
    padded = F.concat(F.array_repeat(F.lit(None).cast("string"), -first), words)
    fields = [
        F.slice(padded, k - first + 1, F.greatest(F.size(padded) - (k - first), F.lit(0))).alias(f"w{k}")
        for k in range(first, last + 1)
    ]
    return F.arrays_zip(F.sequence(F.lit(0), F.size(words)).alias("at"), *fields)


def word(k: int) -> Column:
    """The word ``k`` places after a row of :func:`places`."""
    return F.col(f"`w{k}`")


def _bits(value: Column) -> list[Column]:
    """Three places of a hash in a filter."""
    return [F.shiftrightunsigned(value, k).bitwiseAND(F.lit((1 << FILTER_POWER) - 1)) for k in (0, 21, 42)]


def hash_filter(hashes: DataFrame) -> Column:
    """All values of the only column of ``hashes`` in one bit array of fixed size, as a constant."""
    spots = hashes.select(F.explode(F.array(*_bits(F.col(hashes.columns[0])))).alias("bit"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    filled = spots.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(mask).alias("bits"))
    longs = ["0"] * (1 << (FILTER_POWER - 6))
    for at, bits in filled.collect():
        longs[at] = str(bits)
    return F.split(F.lit(",".join(longs)), ",").cast("array<long>")


def may_hold(bits: Column, value: Column) -> Column:
    """Whether a filter may hold a hash; false only if it doesn't."""
    known = [F.getbit(bits[F.shiftright(at, 6).cast("int")], (at % 64).cast("int")) == 1 for at in _bits(value)]
    return known[0] & known[1] & known[2]


def ready_to_join(hits: DataFrame) -> DataFrame:
    """Deal the few hits of a scan out evenly before they are joined.

    This also ends the generated method of the scan; with a join in it, it
    would be too large for the JVM to compile.
    """
    return hits.hint("rebalance")
