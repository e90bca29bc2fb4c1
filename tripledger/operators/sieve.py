"""Setting aside the stored rows that a batch cannot concern, without shuffling them.

A few late trips reach into months of millions. A *sieve* is a Bloom filter of their keys, kept as a table of 64-bit
words that is small enough to broadcast. It catches every row of these keys, and by chance all rows of a few others.
The caught rows are still compared by their keys, so the sieve only decides how many rows are shuffled.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.keys import key_digest
from tripledger.scratch import materialize

# A period is worth sieving if it stores this many rows, and this many times what the batch brings.
_MIN_STORED_ROWS = 100_000
_MIN_STORED_PER_INCOMING = 3

# So filled, a sieve catches about one in a hundred other keys.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4

# This bounds what is broadcast. With more keys than fit, the words get fuller and catch more of the others.
_MAX_WORDS = 2**21

# Six bits of a digest choose each of the key's bits in its word, and the rest chooses the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * each}) & 63))"
    for each in range(_BITS_PER_KEY)
)


def find_sparse_periods(*, stored: Counter, incoming: Counter) -> Counter:
    """The large periods of which a batch can concern only a small part, with its number of rows in each."""
    least = {
        name: max(_MIN_STORED_ROWS, _MIN_STORED_PER_INCOMING * rows)
        for name, rows in incoming.items()
    }
    return Counter(
        {name: rows for name, rows in incoming.items() if stored[name] >= least[name]}
    )


class KeyBloomFilter:
    """The keys of about ``count`` rows, for tables whose key has the same types. Making one runs a job."""

    def __init__(self, rows: DataFrame, key: Sequence[str], count: int):
        words = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self.stray_share = (
            1 - math.exp(-_BITS_PER_KEY * count / (64 * words))
        ) ** _BITS_PER_KEY
        self._digest = key_digest(key)
        self._word = F.shiftrightunsigned("_digest", 6 * _BITS_PER_KEY) % words
        self._words = materialize(
            self._with_word(rows)
            .groupBy("_word")
            .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _set"))
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """All rows of the sieve's keys, and those of about ``stray_share`` of the other keys."""
        return self._where(rows, _might_contain())

    def passed(self, rows: DataFrame) -> DataFrame:
        """The rows that are not ``caught``."""
        return self._where(rows, ~_might_contain())

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        looked_up = self._with_word(rows).join(
            F.broadcast(self._words), "_word", "left"
        )
        return looked_up.filter(condition).drop("_digest", "_word", "_set")

    def _with_word(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_digest", self._digest).withColumn("_word", self._word)


def _might_contain() -> Column:
    return F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_set, 0L)) = 0")
