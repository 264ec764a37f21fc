"""Word and line expressions over text columns, built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it.

    Functions on arrays look their arguments up again for every element, so a
    value that such a function needs as a whole has to be bound first."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+")
    )


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE)) != ""


def lines(text: Column) -> Column:
    """The text between line feeds; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def windows(hashes: Column, n: int) -> Column:
    """One hash for each run of ``n`` entries of an array; none if it is shorter."""
    def of(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - n)
        return F.when(
            F.size(h) >= n, F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(n))))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(hashes, of)


def n_covered_by_repeats(hashes: Column, width: int) -> Column:
    """How many positions the windows cover whose hash occurs at least twice, where
    the window at position i covers i to i + ``width`` - 1.

    Each hash gives its low bits up to its position, just as many as positions need,
    and the array is sorted: equal hashes are then neighbours that know where they are."""
    def flagged(h: Column) -> Column:
        bits = F.ceil(F.log2(F.size(h) + F.lit(1))).cast("int")
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))))

        def same(x: Column, y: Column) -> Column:
            return F.coalesce(x.bitwiseXOR(y) <= low, F.lit(False)) & F.coalesce(x.bitwiseXOR(y) >= 0, F.lit(False))

        return let(
            F.struct(packed.alias("p"), low.alias("low")),
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s["p"],
                        lambda x, j: same(x, F.get(s["p"], j + 1)) | same(x, F.when(j > 0, F.get(s["p"], j - 1))),
                    ),
                    lambda x: x.bitwiseAND(s["low"]),
                )
            ),
        )

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions, lambda p, j: F.least(F.lit(width).cast("bigint"), F.coalesce(F.get(positions, j + 1) - p, F.lit(width)))
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(
            let(flagged(h), covered)
        ),
    )
