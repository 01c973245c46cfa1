"""Banded bit-parallel edit distance as a native Spark expression (Myers, 1999, with the diagonal band of Hyyrö, 2003).

One column of the dynamic programming matrix is stored as two bit vectors, which mark the cells whose vertical delta is
+1 or -1. Only the ``2 * limit + 1`` diagonals centred on the main diagonal can lie on a path within the edit limit, so
a column of any length fits in one integer and is updated with a few bitwise operations.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.expressions import bind

# The largest limit whose band fits in a 64-bit integer with room for the carry bit.
MAX_EDITS = 30


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the character-level Levenshtein distance, or ``limit + 1`` if it exceeds ``limit`` or either text is null."""

    def stripped_distance(affixes: Column) -> Column:
        char_arrays = [
            _split_characters(strip_affixes(text, affixes)) for text in (left, right)
        ]
        return bind(
            F.array(char_arrays), lambda pair: _banded_distance(pair[0], pair[1], limit)
        )

    min_length = F.least(F.length(left), F.length(right))
    length_diff_within_limit = F.abs(F.length(left) - F.length(right)) <= limit
    distance = bind(
        common_affix_lengths((left, right), (left, right), min_length),
        stripped_distance,
    )
    return F.when(length_diff_within_limit, distance).otherwise(limit + 1)


def common_affix_lengths(
    prefix_pair: tuple[Column, Column],
    suffix_pair: tuple[Column, Column],
    max_len: Column,
) -> Column:
    """Return one pair's common ``prefix`` length and another's common ``suffix`` length, totalling at most ``max_len``."""

    def with_suffix(prefix: Column) -> Column:
        return F.struct(
            prefix.alias("prefix"),
            _common_affix_length(F.right, *suffix_pair, max_len - prefix).alias(
                "suffix"
            ),
        )

    return bind(_common_affix_length(F.left, *prefix_pair, max_len), with_suffix)


def strip_affixes(text: Column, affixes: Column) -> Column:
    """Strip the affixes measured by ``common_affix_lengths``. Stripping both texts preserves their edit distance."""
    return F.substr(
        text,
        affixes["prefix"] + 1,
        F.length(text) - affixes["prefix"] - affixes["suffix"],
    )


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    max_len: Column,
) -> Column:
    """Binary search for the length of the longest common prefix or suffix, as extracted by ``affix_fn``."""

    def extend(length: Column, power: Column) -> Column:
        new_len = length + F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            (new_len <= max_len)
            & (affix_fn(left, new_len) == affix_fn(right, new_len)),
            new_len,
        ).otherwise(length)

    return F.aggregate(
        F.sequence(F.log2(max_len + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend,
    )


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _banded_distance(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Compute the banded edit distance of two character arrays. In column j, bit k represents row ``j - limit + k``."""
    band_mask = 2 ** (2 * limit + 1) - 1
    padding_mask = 2**limit - 1
    length_diff = F.size(row_chars) - F.size(column_chars)
    last_diagonal = F.call_function(
        "shiftleft", F.lit(1).cast("long"), limit + length_diff
    )

    def invert(bits: Column) -> Column:
        return bits.bitwiseXOR(band_mask)

    def make_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        vectors = vertical_pos.cast("long").alias("rises"), vertical_neg.cast(
            "long"
        ).alias("falls")
        return F.struct(column.alias("column"), *vectors, distance.alias("distance"))

    def advance(state: Column, column_char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        band_chars = [
            F.get(row_chars, state["column"] + (bit - limit))
            for bit in range(2 * limit + 1)
        ]
        match_mask = sum(
            F.when(char == column_char, 2**bit).otherwise(0).cast("long")
            for bit, char in enumerate(band_chars)
        )

        def compute_diag_zero(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carry_bits.bitwiseOR(matches)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def next_state(diag_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                invert(diag_zero.bitwiseOR(vertical_pos))
            )
            shifted = F.shiftright(diag_zero, 1)
            return make_state(
                state["column"] + 1,
                diag_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    invert(shifted.bitwiseOR(horizontal_pos))
                ),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"]
                + (diag_zero.bitwiseAND(last_diagonal) == 0).cast("int"),
            )

        return F.when(state["distance"] > limit, state).otherwise(
            bind(bind(match_mask, compute_diag_zero), next_state)
        )

    initial_state = make_state(
        F.lit(0),
        F.lit(band_mask - padding_mask),
        F.lit(padding_mask),
        F.abs(length_diff),
    )
    return F.aggregate(column_chars, initial_state, advance)["distance"]
