"""A keyed permutation of mixed-radix numbers, implemented as a Feistel network of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagelag.llm.documents import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array with ``0 <= symbols[i] < radices[i]`` bijectively to another array with the same bounds.

    The two halves are the symbols at even and at odd positions. Each round adds a SHA-256 keystream to one half,
    element-wise and modulo the radix. The keystream is derived from the key, the round number, the radices and the
    other half. Every output is valid for the format, so no cycle walking is needed. ``inverse`` reverses the
    permutation.
    """
    rounds = (
        F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    )

    def apply_round(state: Column, round_no: Column, bases: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_no) % 2 == 1)
        seed = F.sha2(
            F.concat_ws(
                "|",
                key,
                *(part.cast("string") for part in (round_no, bases, fixed_half))
            ),
            256,
        )

        def shift_symbol(symbol: Column, i: Column, round_seed: Column) -> Column:
            offset = F.conv(
                F.sha2(F.concat(round_seed, i.cast("string")), 256).substr(1, 15),
                16,
                10,
            ).cast("bigint")
            shifted = F.pmod(
                symbol - offset if inverse else symbol + offset, bases[i]
            ).cast("int")
            return F.when((i + round_no) % 2 == 0, shifted).otherwise(symbol)

        return let(
            seed,
            lambda round_seed: F.transform(
                state, lambda symbol, i: shift_symbol(symbol, i, round_seed)
            ),
        )

    initial_state = symbols.cast("array<int>")
    return let(
        radices,
        lambda bases: F.aggregate(
            rounds,
            initial_state,
            lambda state, round_no: apply_round(state, round_no, bases),
        ),
    )
