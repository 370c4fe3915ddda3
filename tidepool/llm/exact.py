"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, without rounding on the way.

The characteristic polynomial is computed modulo many primes, each in a Spark
task of its own, and put together by the Chinese remainder theorem.  All its
roots are real, so Descartes' rule counts exactly how many lie above any
number; halving intervals by that count finds every root to as many digits as
wanted, however close the next one is.  Inverse iteration in long fixed-point
numbers turns a root into its eigenvector.

Work and memory depend on the matrix alone, never on how many rows it sums
up: its dimension to the third power for each prime, and the number of primes
grows with the dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

ROOT_BITS = 96  # digits of the largest possible root
_FRACTION = 160  # binary places in inverse iteration
_ITERATIONS = 2


def primes_below(limit: int = 2**31) -> Iterator[int]:
    """Primes from ``limit`` down, for limits up to 2^31 (Miller-Rabin, which errs only beyond)."""
    for number in range(limit - 1, 2, -1):
        twos = ((number - 1) & (1 - number)).bit_length() - 1
        odd = (number - 1) >> twos
        if number % 2 and all(
                base % number == 0 or pow(base, odd, number) == 1
                or any(pow(base, odd << power, number) == number - 1 for power in range(twos))
                for base in (2, 3, 5, 7)):
            yield number


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, lowest first, through Hessenberg form."""
    form = (matrix % prime).astype(np.int64)
    size = len(form)
    for column in range(size - 2):
        below = np.flatnonzero(form[column + 1:, column])
        if not len(below):
            continue
        first, pivot = column + 1, column + 1 + below[0]
        form[[first, pivot]] = form[[pivot, first]]
        form[:, [first, pivot]] = form[:, [pivot, first]]
        ratio = form[first + 1:, column] * pow(int(form[first, column]), -1, prime) % prime
        form[first + 1:] = (form[first + 1:] - ratio[:, None] * form[first]) % prime
        form[:, first] = (form[:, first] + (form[:, first + 1:] * ratio % prime).sum(axis=1)) % prime
    # polynomials of the leading blocks, each from those before it
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for block in range(size):
        factors, product = np.zeros(block + 1, np.int64), 1
        for row in range(block, -1, -1):
            factors[row] = int(form[row, block]) * product % prime
            product = product * int(form[row, row - 1]) % prime if row else 0
        leading[block + 1, 1:] = leading[block, :-1]
        leading[block + 1] -= (factors[:, None] * leading[:block + 1] % prime).sum(axis=0)
        leading[block + 1] %= prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest first, for a positive semidefinite matrix of integers."""
    size = len(matrix)
    # symmetric functions of roots whose mean is known are largest when all roots are equal
    mean = sum(int(matrix[n, n]) for n in range(size)) // max(size, 1) + 2
    bits = size * mean.bit_length() + 2
    primes = list(islice(primes_below(), bits // 30 + 1))

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "residues": [
                polynomial_modulo(matrix, prime) for prime in batch["prime"].tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(tasks)
             .mapInPandas(residues, "prime long, residues array<long>").collect())
    modulus = math.prod(primes)
    whole = [0] * (size + 1)
    for prime, own in found:
        unit = modulus // prime * pow(modulus // prime, -1, prime)
        whole = [(value + unit * residue) % modulus for value, residue in zip(whole, own)]
    return [value - modulus if 2 * value > modulus else value for value in whole]


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The largest positive roots of a real-rooted polynomial, as ``(roots, places)``.

    Roots are rounded down to ``places`` binary places and given as integers
    in units of the last place, repeated as often as they occur.
    """
    degree = len(polynomial) - 1
    bound = abs(polynomial[-2]).bit_length() if degree else 0  # the roots sum up to this coefficient
    places = max(0, ROOT_BITS - bound)
    scaled = [value << places * (degree - power) for power, value in enumerate(polynomial)]

    @cache
    def above(point: int) -> int:
        """How many roots are larger: the changes of sign after moving ``point`` to zero."""
        moved = scaled[:]
        for low in range(degree):
            for power in range(degree - 1, low - 1, -1):
                moved[power] += point * moved[power + 1]
        signs = [value > 0 for value in moved if value]
        return sum(one != other for one, other in zip(signs, signs[1:]))

    roots = []
    for place in range(1, min(count, above(0)) + 1):
        low, high = 0, 1 << (bound + places)
        while high - low > 1:
            middle = (low + high) // 2
            if above(middle) >= place:
                low = middle
            else:
                high = middle
        roots.append(low)
    return roots, places


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``matrix`` to the power -1 times ``right``, in fixed point with pivots."""
    rows = np.column_stack([matrix, right])
    size = len(matrix)
    for column in range(size):
        pivot = column + max(range(size - column), key=lambda row: abs(rows[column + row, column]))
        rows[[column, pivot]] = rows[[pivot, column]]
        rows[column, column] = rows[column, column] or 1
        ratio = (rows[column + 1:, column] << _FRACTION) // rows[column, column]
        rows[column + 1:, column:] -= ratio[:, None] * rows[column, column:] >> _FRACTION
    solution = rows[:, size].copy()
    for row in range(size - 1, -1, -1):
        known = sum(rows[row, row + 1:size] * solution[row + 1:])
        solution[row] = ((rows[row, size] << _FRACTION) - known) // rows[row, row]
    return solution


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << _FRACTION) // max(1, math.isqrt(int(sum(vector * vector))))


def eigenpairs(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[int], np.ndarray, int]:
    """The largest positive eigenvalues of a semidefinite matrix of Python integers, with unit vectors.

    Returns ``(values, vectors, places)``: whole numbers in units of
    ``places`` binary places, and one vector per row as doubles.  There are
    fewer than ``count`` where the rank is lower.  Vectors of equal
    eigenvalues are orthogonal like all others.
    """
    roots, places = largest_roots(characteristic_polynomial(spark, matrix), count)
    size, draw = len(matrix), np.random.default_rng(1)
    wide = np.array(matrix, object) << (places + _FRACTION)
    found: list[np.ndarray] = []
    for root in roots:
        near = wide - np.diag(np.array([(2 * root + 1) << (_FRACTION - 1)] * size, object))
        vector = np.array([int(value) for value in draw.integers(-2**30, 2**30, size)], object) << (_FRACTION - 30)
        for _ in range(_ITERATIONS):
            vector = _unit(_solved(near, vector))
            for other in found:
                vector = vector - (other * (sum(other * vector) >> _FRACTION) >> _FRACTION)
            vector = _unit(vector)
        found.append(vector)
    return roots, np.array([[value / (1 << _FRACTION) for value in vector] for vector in found]).reshape(-1, size), places
