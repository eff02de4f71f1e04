"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quaymark.llm.documents import PassthroughColumns, let, text_or_empty, split_words

_LOW_32_BITS_MASK = 2**32 - 1

# Joins the values of two adjacent runs, given the length of the right one, whose value is null beyond the end.
_Combiner = Callable[[Column, Column, int], Column]


@dataclass(frozen=True)
class Winnowing:
    """Hashes every ``gram`` consecutive words and keeps the least hash of every ``window``, the rightmost if tied.

    Two texts that share ``gram + window - 1`` words in a row are sure to share a kept hash at the same place in that
    passage, and a shared passage shorter than ``gram`` words never shows. About 2 in ``window + 1`` hashes are kept.
    ``by_character`` counts code points instead of words, for scripts that are written without spaces.
    """

    gram: int = 5
    window: int = 8
    by_character: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError("gram lies between 1 and 63, and window is at least 1")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add the ``fingerprint`` of each whole ``text``, without a shuffle.

        Every row is returned, repeated ones too, and a table without rows gives none. A null text is empty, and the
        fingerprint grows with the text. Other columns pass through, null or not, unless they have the output's name.
        """
        carrier = PassthroughColumns(docs, text=text_or_empty())
        return carrier.result(carrier.rows, fingerprint=self.fingerprint(col("text")))

    def fingerprint(self, text: Column) -> Column:
        """The kept hashes in reading order, as an array of ``hash`` and ``position``, the gram's first word from 0.

        A text shorter than a gram is padded to one, and fewer grams than a window are one window. So the array is
        empty only for a null text or one without words.
        """
        return let(self.gram_hashes(text), self._winnowed)

    def gram_hashes(self, text: Column) -> Column:
        """The rolling hash of each gram: a cyclic polynomial, which rotates by one bit for each word that follows."""
        text = coalesce(text, lit(""))
        units = (
            regexp_extract_all(text, lit("(?s)."), 0)
            if self.by_character
            else split_words(text)
        )
        return _reduce_sliding_windows(
            transform(units, lambda unit: xxhash64(unit)), self.gram, _combine_hashes
        )

    def _winnowed(self, hashes: Column) -> Column:
        """Hashes compete by their upper half. The lower half holds the position reversed, so the rightmost wins."""

        def rank(value: Column, position: Column) -> Column:
            return value.bitwiseOR(_LOW_32_BITS_MASK).bitwiseXOR(position)

        def entry(winner: Column) -> Column:
            position = bitwise_not(winner).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return struct(hashes[position].alias("hash"), position.alias("position"))

        winners = _reduce_sliding_windows(
            transform(hashes, rank),
            self.window,
            lambda left, right, _: least(left, right),
        )
        return transform(array_distinct(winners), entry)


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have. Two empty fingerprints are alike."""

    def share(union: Column) -> Column:
        return when(union == 0, 1.0).otherwise(
            size(array_intersect(first["hash"], second["hash"])) / union
        )

    return let(size(array_union(first["hash"], second["hash"])), share)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint written as ``position:hash`` in hexadecimal, with spaces between the entries."""
    entries = transform(
        fingerprint,
        lambda own: concat(F.hex(own["position"]), lit(":"), F.hex(own["hash"])),
    )
    return array_join(entries, " ")


def _combine_hashes(left: Column, right: Column, steps: int) -> Column:
    rotated = shiftleft(left, steps).bitwiseOR(shiftrightunsigned(left, 64 - steps))
    return rotated.bitwiseXOR(coalesce(right, lit(0)))


def _reduce_sliding_windows(values: Column, width: int, join: _Combiner) -> Column:
    """The joined value of each run of ``width`` values, or of all values if they are fewer."""
    return let(
        values,
        lambda own: F.slice(
            _reduce_windows_by_doubling(own, width, join),
            1,
            greatest(size(own) - width + 1, lit(1)),
        ),
    )


def _reduce_windows_by_doubling(values: Column, width: int, join: _Combiner) -> Column:
    """Each run's value is rolled on from those of shorter runs, so the passes grow with the logarithm of the width."""

    def joined(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        return zip_with(
            left,
            F.slice(right, left_width + 1, size(right)),
            lambda x, y: join(x, y, right_width),
        )

    if width == 1:
        return values
    if width % 2:
        return joined(
            _reduce_windows_by_doubling(values, width - 1, join), width - 1, values, 1
        )
    return let(
        _reduce_windows_by_doubling(values, width // 2, join),
        lambda halves: joined(halves, width // 2, halves, width // 2),
    )
