"""Whitening of embeddings by principal components that are exact to double precision.

Vectors become whole numbers, so their scatter matrix is one as well and can be summed up in any
order without rounding. Its characteristic polynomial is computed exactly: tasks reduce the matrix
to Hessenberg form modulo one prime each, and Chinese remaindering joins the results. All roots of
the polynomial are real, so the sign changes of its shifted coefficients count the roots above any
number; halving intervals by that count isolates each root to any precision. The components are
found by inverse iteration with 80 digits. Only numbers that depend on the vectors' length and not
on their count reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import isqrt, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.texts import stored

#: Vectors are multiplied by this before they are rounded down.
STEPS = 256
DIGITS = 80
#: Bits to which a root is known.
ROOT_BITS = 96
#: Bits of one limb of a number: products of limbs of 8,192 rows are exact in a double.
LIMB, ROWS = 20, 8192
HALF = (1 << 60) - 1


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, exact whatever their size."""
    limbs, rest = [], rows
    while not limbs or np.any((rest != 0) & (rest != -1)):
        limbs.append((rest & ((1 << LIMB) - 1)).astype(float))
        rest = rest >> LIMB
    limbs[-1] += rest.astype(float) * (1 << LIMB)
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            for at in range(0, len(rows), ROWS):
                part = (a[at:at + ROWS].T @ b[at:at + ROWS]).astype(np.int64).astype(object)
                total = total + part * (1 << (LIMB * (i + j)))
    return total


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and summed products of the vectors in column ``x``."""
    side = dimensions + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side), object)
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, dimensions)
            total = total + exact_products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        cells = [int(c) for c in total[np.triu_indices(side)]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(cells)), pa.int32()), pa.array([c & HALF for c in cells], pa.int64()),
             pa.array([Decimal(c >> 60) for c in cells], pa.decimal128(28, 0))], ["cell", "low", "high"])

    # two columns, as the sum of very large numbers would not fit into one
    cells = vectors.select("x").mapInArrow(add, "cell int, low long, high decimal(28,0)").groupBy("cell").agg(
        F.sum(F.col("low").cast("decimal(28,0)")).alias("low"), F.sum("high").alias("high"))
    total = np.zeros((side, side), object)
    upper = np.triu_indices(side)
    for r in cells.collect():
        at = upper[0][r.cell], upper[1][r.cell]
        total[at] = total[at[::-1]] = (int(r.high) << 60) + int(r.low)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2 ** 31."""
    found, high = [], 2**31
    small = [p for p in range(3, isqrt(high) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    while len(found) < count:
        low = high - 2**16
        whole = np.ones(2**16, bool)
        whole[low % 2::2] = False
        for p in small:
            whole[-low % p::p] = False
        found += (low + np.flatnonzero(whole)[::-1]).tolist()
        high = low
    return found[:count]


def characteristic_residues(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p`` below 2 ** 31, constant first."""
    h, size = matrix.copy(), len(matrix)
    for c in range(size - 2):
        below = np.flatnonzero(h[c + 1:, c])
        if not len(below):
            continue
        pivot = c + 1 + below[0]
        h[[c + 1, pivot]] = h[[pivot, c + 1]]
        h[:, [c + 1, pivot]] = h[:, [pivot, c + 1]]
        factors = h[c + 2:, c] * pow(int(h[c + 1, c]), -1, p) % p
        h[c + 2:] = (h[c + 2:] - factors[:, None] * h[c + 1] % p) % p
        h[:, c + 1] = (h[:, c + 1] + (h[:, c + 2:] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, size + 1):
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - h[k - 1, k - 1] * polynomials[k - 1] % p) % p
        through = 1
        for i in range(k - 1, 0, -1):
            through = through * int(h[i, i - 1]) % p
            polynomials[k] = (polynomials[k] - through * int(h[i - 1, k - 1]) % p * polynomials[i - 1] % p) % p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix) of a positive semidefinite matrix, constant first."""
    size = len(matrix)
    # coefficients are sums of products of roots, which stay below (1 + trace / size) ** size
    bound = 2 * (2 + int(sum(matrix.diagonal())) // size) ** size
    moduli = primes(bound.bit_length() // 30 + 1)
    sent = spark.sparkContext.broadcast(matrix.tolist())

    def reduce(values: pd.Series) -> pd.Series:
        cells = np.array(sent.value, object)
        return pd.Series([characteristic_residues((cells % int(p)).astype(np.int64), int(p)) for p in values])

    parts = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(parts).select(
        "prime", F.pandas_udf(reduce, "array<long>")("prime").alias("residues")).collect()
    whole = prod(moduli)
    coefficients = [0] * (size + 1)
    for r in rows:
        others = whole // r.prime
        unit = others * pow(others, -1, r.prime)
        coefficients = [(c + unit * v) % whole for c, v in zip(coefficients, r.residues)]
    return [c - whole if 2 * c > whole else c for c in coefficients]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at``; all roots must be real."""
    shifted = polynomial.copy()
    for low in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, low - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, repeated ones as often as they occur; fewer if there
    are fewer. No root may be negative."""
    size, roots = len(polynomial) - 1, []
    zeros = next(k for k, c in enumerate(polynomial) if c)
    for number in range(min(count, size - zeros)):
        scaled, bits = polynomial, 0
        low, high = 0, -polynomial[size - 1] + 1  # the sum of all roots
        while True:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if roots_above(scaled, middle) > number else (low, middle)
            if low.bit_length() >= ROOT_BITS:
                break
            more = ROOT_BITS - low.bit_length() if low else ROOT_BITS
            bits += more
            low, high = low << more, high << more
            scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
        with localcontext(prec=DIGITS):
            roots.append(Decimal(low + high) / Decimal(2) ** (bits + 1))
    return roots


def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``x`` with ``matrix @ x == right``, by elimination with the largest pivot."""
    rows = np.column_stack([matrix, right])
    for c in range(len(rows)):
        pivot = c + int(np.argmax(np.abs(rows[c:, c])))
        rows[[c, pivot]] = rows[[pivot, c]]
        rows[c + 1:, c:] -= np.outer(rows[c + 1:, c] / rows[c, c], rows[c, c:])
    x = rows[:, -1]
    for c in range(len(rows) - 1, -1, -1):
        x[c] = (x[c] - (rows[c, c + 1:-1] * x[c + 1:]).sum()) / rows[c, c]
    return x


def components(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit vector for each root that ``matrix`` only stretches; all are at right angles."""
    with localcontext(prec=DIGITS):
        found: list[np.ndarray] = []
        cells = np.vectorize(Decimal, otypes=[object])(matrix)
        for number, root in enumerate(roots):
            shifted = cells - np.diag([root] * len(cells))
            vector = np.array([Decimal(2 + number + k).sqrt() for k in range(len(cells))], object)
            for _ in range(3):
                vector = solved(shifted, vector)
                for other in found:
                    vector = vector - (vector * other).sum() * other
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
    return found


@dataclass
class Whitening:
    """What was learned from the fit list: its size and sums, and for each component the axis
    (divided by the spread along it) and its share of the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (rows - (self.sums / self.n).astype(float)) @ self.axes

    def deviations(self, rows: np.ndarray) -> list[Decimal | None]:
        """Exact squared distance of each row from the mean, both times ``n``; null beyond 38 digits."""
        large = int(np.abs(rows).max(initial=0)) + 1
        if rows.shape[1] * large * max(large, *(abs(s) for s in self.sums), 1) >= 2**63:
            rows = rows.astype(object)
        squares, along = (rows * rows).sum(axis=1).tolist(), (rows * self.sums.astype(rows.dtype)).sum(axis=1).tolist()
        own = int((self.sums * self.sums).sum())
        exact = (self.n**2 * s - 2 * self.n * a + own for s, a in zip(squares, along))
        return [Decimal(e) if e < 10**38 else None for e in exact]


def steps(vector: str) -> Column:
    """The vector in whole steps; null if it is null or has a null, NaN or infinite entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def fit(distinct: DataFrame, dimensions: int, count: int) -> Whitening:
    """The whitening of up to ``count`` components for the vectors in column ``x``."""
    n, sums, products = scatter(distinct, dimensions)
    matrix = n * products - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, matrix), count)
    axes = [(v * n / r.sqrt()).astype(float) for v, r in zip(components(matrix, roots), roots)]
    explained = [float(r / int(matrix.trace())) for r in roots]
    return Whitening(n, sums, np.array(axes).reshape(-1, dimensions).T, explained)


def identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """How far the whitened fit list's covariance is from the identity, by its worst entry."""
    side = len(whitening.explained) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whitening(batch.column("x").flatten().to_numpy().reshape(-1, len(whitening.sums)))
            rows = np.column_stack([np.ones(len(rows)), rows])
            yield pa.RecordBatch.from_arrays([pa.array(range(side * side), pa.int32()), pa.array((rows.T @ rows).ravel())],
                                             ["cell", "value"])

    cells = distinct.select("x").mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell")
    total = np.array([r[1] for r in cells.collect()]).reshape(side, side) / whitening.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(side - 1)).max())


def whitened_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 4) -> DataFrame:
    """Each vector along the ``count`` strongest components, scaled to unit variance.

    Entries are multiplied by 256 and rounded down. Components and variances come from the list
    of distinct vectors. Returns one row per vector and component: ``key``, ``component`` (from
    1), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, both times n),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest entry of
    the whitened list's covariance minus the identity). Vectors that are null, empty or hold a
    null, NaN or infinite entry are left out. If vectors differ in length, the most frequent
    length is used, the larger one of two, and the others get null results. Components without
    variance don't exist: equal vectors only, like an empty table, give no rows.
    """
    prepared = rows.select(F.col(key).alias("key"), steps(vector).alias("x")).where(F.size("x") > 0)
    every = stored(prepared.select("x").distinct())
    common = every.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 1
    distinct = every.where(F.size("x") == dimensions)
    whitening = fit(distinct, dimensions, count) if common else None
    found = len(whitening.explained) if whitening else 0
    error = identity_error(distinct, whitening) if found else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.asarray(pc.equal(pc.list_value_length(batch.column("x")), dimensions))
            held = batch.column("x").filter(pa.array(fits)).flatten().to_numpy().reshape(-1, dimensions)
            values, deviations = np.full((len(fits), found), np.nan), np.full(len(fits), None, object)
            values[fits], deviations[fits] = whitening(held), whitening.deviations(held)
            row = np.repeat(np.arange(len(fits)), found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(fits))),
                 pa.array(deviations[row], pa.decimal128(38, 0)), pa.array(values.ravel(), from_pandas=True),
                 pa.array(np.tile(whitening.explained, len(fits)))],
                ["key", "component", "deviation", "whitened", "explained"])

    kind = prepared.schema["key"].dataType.simpleString()
    if not found:
        prepared = prepared.where("false")
    out = prepared.mapInArrow(project, f"key {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select(F.col("key").alias(key), "component", F.lit(whitening.n if whitening else 0).cast("long").alias("n"),
                      "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along their four strongest components; a deviation too large for a long is null."""
    rows = whitened_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
