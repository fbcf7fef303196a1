"""Bit-packs an entity's option usage into a few integer columns for reporting.

Each option occupies four bits, and priority ``p`` sets the lowest ``p`` of them, so a bitwise OR
across rows yields the highest priority per option. A roll-up therefore shuffles one narrow row per
entity instead of one per entity and option, and uses fixed-size aggregation buffers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr

from estate_audit.functions.columns import text_array
from estate_audit.functions.strength import STRENGTH_LEVELS

_BITS_PER_OPTION = len(STRENGTH_LEVELS)
_OPTIONS_PER_WORD = 64 // _BITS_PER_OPTION
_SYMBOLS_WEAKEST_FIRST = [strength.symbol for strength in reversed(STRENGTH_LEVELS)]


@dataclass(frozen=True)
class UsageBitPacker:
    """Packs the usage of ``options``, in order, into the 64-bit words named by ``columns``."""

    options: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [
            f"_usage_{word_index}"
            for word_index in range(len(self.options) // _OPTIONS_PER_WORD + 1)
        ]

    def pack(self, df: DataFrame) -> DataFrame:
        """Add packed columns that encode each row's ``option_key`` and ``priority``."""
        option_index = (
            array_position(text_array(*self.options), df["option_key"]).cast("int") - 1
        )
        bitmask = _bitmask_expr("priority", f"_place % {_OPTIONS_PER_WORD}")
        packed_cols = {
            name: expr(
                f"if(_place >= 0 AND _place DIV {_OPTIONS_PER_WORD} = {word_index}, {bitmask}, 0)"
            )
            for word_index, name in enumerate(self.columns)
        }
        return (
            df.withColumn("_place", option_index)
            .withColumns(packed_cols)
            .drop("_place")
        )

    def pack_symbols(self, symbol_cols: Sequence[str]) -> list[str]:
        """Build SQL expressions for the packed columns from one symbol column per option."""
        masks_by_word = [["0L"] for _ in self.columns]
        for option_index, name in enumerate(symbol_cols):
            word_index, slot = divmod(option_index, _OPTIONS_PER_WORD)
            masks_by_word[word_index].append(
                _bitmask_expr(
                    f"find_in_set({name}, '{','.join(_SYMBOLS_WEAKEST_FIRST)}')", slot
                )
            )
        return [
            f"{' | '.join(masks)} AS {name}"
            for name, masks in zip(self.columns, masks_by_word)
        ]

    def symbols(self) -> Column:
        """Unpack usage into an array of option symbols, with '' for zero or null usage."""
        shifts_expr = f"sequence(0, 63, {_BITS_PER_OPTION})"
        priority_expr = f"bit_count(shiftright(coalesce(word, 0), shift) & {2**_BITS_PER_OPTION - 1})"
        symbol_expr = f"array('', {', '.join(map(repr, _SYMBOLS_WEAKEST_FIRST))})[{priority_expr}]"
        words_expr = f"array({', '.join(self.columns)})"
        word_symbols_expr = f"transform({shifts_expr}, shift -> {symbol_expr})"
        return expr(f"flatten(transform({words_expr}, word -> {word_symbols_expr}))")

    def strongest(self) -> list[Column]:
        """Return bitwise OR aggregates that keep each option's highest priority in a group."""
        return [expr(f"bit_or({name}) AS {name}") for name in self.columns]


def _bitmask_expr(priority_expr: str, slot: int | str) -> str:
    return (
        f"shiftleft(shiftleft(1L, {priority_expr}) - 1, {_BITS_PER_OPTION} * ({slot}))"
    )
