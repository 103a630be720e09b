"""Join texts that differ by at most two characters, without comparing every pair.

A text cut into one segment more than the edits allowed keeps one of its
segments whole, so the other text holds that segment close to its place.  The
texts are cut into their two or three segments.  Each target is repeated for
every piece of it that can be such a segment, up to 25 times, so the targets
should be the smaller side.  Only pairs with a common piece are compared, first
by which characters they hold an odd number of times: an edit changes that for
two characters at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
SEGMENT_KEY = ["_of_length", "_edits", "number", "_segment"]


def _segment(length: str, edits: str, number: str) -> tuple[str, str]:
    """Start (from 0) and length of a segment of a text, in SQL: all are equally long, but the last ones may have a character more."""
    longer = f"greatest(0, {number} - ({edits} + 1 - {length} % ({edits} + 1)))"
    size = f"cast({length} div ({edits} + 1) as int)"
    return f"{number} * {size} + {longer}", f"{size} + if({number} >= {edits} + 1 - {length} % ({edits} + 1), 1, 0)"


def _odd_characters(text: str) -> Column:
    """A bit for each character, by its code modulo 64, that a text holds an odd number of times."""
    return F.expr(f"aggregate(split({text}, ''), 0L, (odd, c) -> odd ^ shiftleft(1L, ascii(c) % 64))")


def _segments(texts: DataFrame, text: str, edits: Column) -> DataFrame:
    """Each text once per segment: one more than the edits it may take."""
    cut = texts.withColumn("_edits", edits).where("_edits > 0").withColumns({"_of_length": F.length(text), "_odd": _odd_characters(text)})
    cut = cut.withColumn("number", F.explode(F.expr("sequence(0, _edits)")))
    start, size = _segment("_of_length", "_edits", "number")
    return cut.withColumn("_segment", F.expr(f"substring({text}, {start} + 1, {size})"))


def _pieces(targets: DataFrame, target: str, most: int) -> DataFrame:
    """Each target once per piece that can be a segment of a close text, with how many characters the two may hold oddly in only one of them."""
    # How far a piece can lie from its segment's place: edits before it move it, and those after it must make up the rest.
    pieces = [(k, longer, number, shift) for k in range(1, most + 1) for longer in range(-k, k + 1) for number in range(k + 1)
              for shift in range(-number, number + 1) if abs(shift - longer) <= k - number]
    looked_up = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(piece, ("_edits", "longer", "number", "shift")))) for piece in pieces))
    held = targets.withColumns({"_length": F.length(target), "_other_odd": _odd_characters(target)}).select("*", F.inline(looked_up)).where("_length > _edits")
    start, size = _segment("(_length - longer)", "_edits", "number")
    held = held.withColumns({"_start": F.expr(f"{start} + shift"), "_size": F.expr(size), "_of_length": F.expr("_length - longer")})
    held = held.where("_start >= 0 and _start + _size <= _length").withColumn("_segment", F.expr(f"substring({target}, _start + 1, _size)"))
    # A character more or less changes one of them, a replaced one two.
    return held.select(*targets.columns, *SEGMENT_KEY, "_other_odd", F.expr("2 * _edits - abs(longer)").alias("_most_odd"))


def close_texts(texts: DataFrame, text: str, targets: DataFrame, target: str, edits: Column | Callable[[Column], Column], most: int = MOST_EDITS) -> DataFrame:
    """Pairs of a row of ``texts`` and one of ``targets`` whose texts are ``edits`` or fewer edits apart, with their distance.

    An edit inserts, deletes or replaces a character (code point).  ``edits``
    is a column of ``texts`` from 0 to ``most``; rows with 0 have no pairs.
    If it depends on a text's length alone, give it as a function of the
    length: pieces for other lengths are then left out before the join.
    Targets no longer than the edits are left out.
    """
    held = _pieces(targets, target, most)
    if not isinstance(edits, Column):
        held = held.where(edits(F.col("_of_length")) == F.col("_edits"))
        edits = edits(F.length(text))
    # Never broadcast: the estimated size of the targets does not count their pieces.
    pairs = _segments(texts, text, edits).join(held.hint("merge"), SEGMENT_KEY).where("bit_count(_odd ^ _other_odd) <= _most_odd")
    pairs = pairs.withColumn("distance", F.expr(f"levenshtein({text}, {target}, _edits)"))
    return pairs.where("distance >= 0").select(*texts.columns, *targets.columns, "distance")
