"""Reproducible hash functions for vertex colours, edge buckets and sketch cells.

Coefficients are fixed before a plan is built, never drawn inside it, so a task that runs again after
an executor is lost hashes every value as it did before.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from trisketch.validation import require_positive

DEFAULT_PRIME = 8191
# The largest prime for which a * (x mod prime) + b always fits a BIGINT.
LARGE_PRIME = 2**31 - 1
DEFAULT_SEED = 42


class HashRow(NamedTuple):
    """The coefficients of one colouring run or one sketch row."""

    idx: int
    a: int
    b: int
    sign_a: int
    sign_b: int


@dataclass(frozen=True)
class HashParams:
    """A list of linear hash functions ``(a * x + b) mod prime``.

    Ids that are equal modulo the prime hash alike under every row. Use ``LARGE_PRIME`` where there are
    far more than 8191 ids and that matters.

    The ``row`` argument of the methods is a ``HashRow``, or the struct column made by ``each_row``.
    """

    rows: tuple[HashRow, ...]
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        require_positive(rows=len(self.rows))
        if not 2 <= self.prime <= LARGE_PRIME:
            raise ValueError(
                f"prime must lie between 2 and {LARGE_PRIME}, got {self.prime}"
            )
        if len({row.idx for row in self.rows}) != len(self.rows):
            raise ValueError("every hash row needs an idx of its own")
        for row in self.rows:
            if (
                min(row.a, row.sign_a) < 1
                or min(row.b, row.sign_b) < 0
                or max(row[1:]) >= self.prime
            ):
                raise ValueError(
                    f"{row} has a coefficient outside the range of prime {self.prime}"
                )

    @classmethod
    def from_seed(
        cls, count: int, seed: int = DEFAULT_SEED, prime: int = DEFAULT_PRIME
    ) -> HashParams:
        """Draw ``count`` rows. The same seed always gives the same rows."""
        require_positive(count=count)
        draw = random.Random(seed).randrange
        rows = (
            HashRow(idx, draw(1, prime), draw(prime), draw(1, prime), draw(prime))
            for idx in range(count)
        )
        return cls(tuple(rows), prime)

    @classmethod
    def from_table(
        cls, table: DataFrame, count: int, prime: int = DEFAULT_PRIME
    ) -> HashParams:
        """Take the rows with ``idx`` 0 to ``count - 1`` from a table with the columns of ``HashRow``."""
        require_positive(count=count)
        wanted = table.filter(col("idx").between(0, count - 1)).select(*HashRow._fields)
        rows = tuple(HashRow(*row) for row in wanted.orderBy("idx").take(count + 1))
        if [row.idx for row in rows] != list(range(count)):
            raise ValueError(
                f"the hash table must hold each idx from 0 to {count - 1} exactly once"
            )
        return cls(rows, prime)

    def __len__(self) -> int:
        return len(self.rows)

    def subset(self, start: int, stop: int) -> HashParams:
        """The rows at positions ``start`` to ``stop - 1``, which keep their ``idx``."""
        return replace(self, rows=self.rows[start:stop])

    def as_array(self) -> Column:
        """The rows as a constant array of structs."""
        structs = ", ".join(
            f"struct({row.idx} AS idx, {row.a}L AS a, {row.b}L AS b, "
            f"{row.sign_a}L AS sign_a, {row.sign_b}L AS sign_b)"
            for row in self.rows
        )
        return expr(f"array({structs})")

    def each_row(self) -> Column:
        """A generator that repeats its input row once per hash row, as a struct of the coefficients."""
        return explode(self.as_array())

    def residue(self, column: str) -> Column:
        """The non-negative remainder of an id, which is all that the hash functions see of it."""
        return pmod(col(column).cast("bigint"), self.prime)

    def value(self, column: str, row: HashRow | Column) -> Column:
        """The hash of an id, from 0 to ``prime - 1``."""
        return (self.residue(column) * row.a + row.b) % self.prime

    def bucket(self, column: str, row: HashRow | Column, size: int | Column) -> Column:
        """The colour or sketch bucket of an id, from 0 to ``size - 1``."""
        return (self.value(column, row) % size).cast("int")

    def sign(self, column: str, row: HashRow | Column) -> Column:
        """+1 where the id's hash under the sign coefficients is odd, -1 where it is even."""
        return (self.residue(column) * row.sign_a + row.sign_b) % self.prime % 2 * 2 - 1


def edge_bucket(
    first: str, second: str, buckets: int, seed: int = DEFAULT_SEED
) -> Column:
    """The bucket of an undirected edge, from 0 to ``buckets - 1``.

    It is the first eight hex digits of ``md5('<seed>,<smaller end>,<larger end>')`` modulo ``buckets``,
    so any other tool can reproduce it.
    """
    text = concat_ws(",", lit(str(seed)), least(first, second), greatest(first, second))
    digest = conv(substring(md5(text), 1, 8), 16, 10).cast("bigint")
    # Never null, and marked so: a join on the bucket would otherwise compute the digest again to test that.
    return coalesce((digest % buckets).cast("int"), lit(0))


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """A well-mixed hash of the columns, uniform from 0 to ``2**63 - 1``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 1)


def chance(seed: int, *columns: Column | str) -> Column:
    """A repeatable stand-in for ``rand()``: uniform between 0 and 1, and fixed by the columns."""
    return uniform_hash(seed, *columns) / float(2**63)
