"""Edit distance between strings as built-in expressions, exact up to a small bound."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast.llm.corpus import let_bind

MAX_DISTANCE_BOUND = 30

_INITIAL_CHECK_CHARS = 8
_PARITY_WORDS = 4


def banded_levenshtein(one: Column, other: Column, bound: int) -> Column:
    """The Levenshtein distance in code points if it is at most ``bound``, else ``bound + 1``.

    What the strings share at their start and end is set aside, since it costs no edit. The letters
    right after the first difference are tried by themselves, which settles most distant pairs.
    """
    if not 0 <= bound <= MAX_DISTANCE_BOUND:
        raise ValueError(
            f"The band must fit one machine word, so the bound is 0 to {MAX_DISTANCE_BOUND}."
        )

    def without_start(pair: Column) -> Column:
        shared = _common_affix_length(pair, at_end=False)
        return let_bind(
            shared, lambda n: F.transform(pair, lambda text: F.substr(text, n + 1))
        )

    def without_last(pair: Column, count: Column) -> Column:
        """The distance without so many last letters of both, which is never more than with them."""
        rests = let_bind(
            count,
            lambda n: F.transform(
                pair, lambda text: letters(F.left(text, F.length(text) - n))
            ),
        )
        return let_bind(rests, lambda rest: _myers_distance(rest[0], rest[1], bound))

    def measure(pair: Column) -> Column:
        shortest = F.least(F.length(pair[0]), F.length(pair[1]))
        first_look = without_last(
            pair, F.greatest(shortest - _INITIAL_CHECK_CHARS, F.lit(0))
        )
        whole = without_last(pair, _common_affix_length(pair, at_end=True))
        return F.when(first_look > bound, bound + 1).otherwise(whole)

    distance = let_bind(let_bind(F.array(one, other), without_start), measure)
    return F.when(F.abs(F.length(one) - F.length(other)) > bound, bound + 1).otherwise(
        distance
    )


def letters(text: Column) -> Column:
    """The code points of a text, each as a string."""
    return F.array_remove(F.split(text, ""), "")


def bigram_parity(text: Column) -> Column:
    """A few 64-bit words. Each pair of neighbouring letters flips one bit of one of them."""

    def numbered_pairs(found: Column) -> Column:
        return F.transform(
            found, lambda letter, at: F.hash(letter, F.get(found, at + 1))
        )

    def word(pairs: Column, number: int) -> Column:
        def flip(flipped: Column, pair: Column) -> Column:
            is_own = F.shiftrightunsigned(pair, 6) % _PARITY_WORDS == number
            return flipped.bitwiseXOR(
                F.call_function("shiftleft", is_own.cast("long"), pair)
            )

        return F.aggregate(pairs, F.lit(0).cast("long"), flip)

    pairs = let_bind(letters(text), numbered_pairs)
    return let_bind(
        pairs, lambda found: F.array(*[word(found, n) for n in range(_PARITY_WORDS)])
    )


def passes_parity_filter(
    one_parity: Column, other_parity: Column, edits: Column
) -> Column:
    """False only if texts with these :func:`letter_pair_parity` values need more edits.

    An edit ends at most two pairs of letters, and begins at most two.
    """
    words = range(_PARITY_WORDS)
    return (
        sum(F.bit_count(one_parity[n].bitwiseXOR(other_parity[n])) for n in words)
        <= 4 * edits
    )


def _common_affix_length(pair: Column, at_end: bool) -> Column:
    """Nearly all the letters that two strings share on one side, by binary search on their bytes.

    The search can stop inside a letter, whose pieces count as one letter at the start of a text and
    as up to three at its end. That many are given back.
    """

    def side(data: Column, size: Column) -> Column:
        return F.substring(data, -size if at_end else F.lit(1), size)

    def search(both: Column) -> Column:
        shortest = F.least(F.length(both[0]), F.length(both[1]))

        def extend(size: Column, power: Column) -> Column:
            more = size + F.call_function("shiftleft", F.lit(1), power)
            same = (more <= shortest) & (side(both[0], more) == side(both[1], more))
            return F.when(same, more).otherwise(size)

        powers = F.sequence(F.log2(shortest + 1).cast("int"), F.lit(0), F.lit(-1))
        shared = let_bind(
            F.aggregate(powers, F.lit(0), extend), lambda size: side(both[0], size)
        )
        return F.greatest(
            F.length(shared.cast("string")) - (3 if at_end else 1), F.lit(0)
        )

    return let_bind(pair.cast("array<binary>"), search)


def _myers_distance(rows: Column, columns: Column, bound: int) -> Column:
    """Myers' bit-vector recurrence in a diagonal band (Hyyrö, 2003), over two arrays of letters.

    Bit k stands for the cell k - bound rows below the main diagonal. ``rises`` and ``falls`` mark
    the cells that are one more or one less than the cell above. The distance is followed along the
    diagonal that ends in the last cell; it never falls, so the work stops once it passes the bound.
    """
    band = (1 << 2 * bound + 1) - 1
    above_first_row = (1 << bound) - 1
    surplus = F.size(rows) - F.size(columns)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(
            rises.cast("long").alias("rises"),
            falls.cast("long").alias("falls"),
            distance.alias("distance"),
        )

    def neither(one: Column, other: Column) -> Column:
        return one.bitwiseOR(other).bitwiseXOR(band)

    def step(before: Column, at: Column) -> Column:
        rises, falls = before["rises"], before["falls"]
        matches = sum(
            F.when(F.get(rows, at + (bit - bound)) == columns[at], 1 << bit).otherwise(
                0
            )
            for bit in range(2 * bound + 1)
        ).cast("long")

        def free_diagonals(equal: Column) -> Column:
            carried = (equal.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(equal).bitwiseOR(falls).bitwiseAND(band)

        def advance(free: Column) -> Column:
            gains = falls.bitwiseOR(neither(free, rises))
            losses = free.bitwiseAND(rises)
            below = F.shiftright(free, 1)
            return state(
                losses.bitwiseOR(neither(below, gains)),
                below.bitwiseAND(gains),
                before["distance"] + 1 - F.getbit(free, bound + surplus),
            )

        following = let_bind(let_bind(matches, free_diagonals), advance)
        return F.when(before["distance"] > bound, before).otherwise(following)

    first = state(F.lit(band ^ above_first_row), F.lit(above_first_row), F.abs(surplus))
    return F.aggregate(F.transform(columns, lambda _, at: at), first, step)["distance"]
