"""Whitening of embeddings from their exact covariance.

Embeddings are scaled and rounded down to whole numbers, so their scatter is an
exact matrix of integers, added up over all partitions. Its characteristic
polynomial is found exactly: modulo many primes by reduction to Hessenberg form,
a task for each few primes, and put together by Chinese remaindering. All its
roots are real, so the sign changes of its coefficients, shifted to a point,
count the roots above that point; halving finds each of the largest roots to as
many bits as wanted. The null space of the matrix less a root, found by inverse
iteration on numbers of hundreds of bits, gives the components, so neither close
nor equal roots cost precision.

Only matrices of the size of one embedding squared pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.session import shared_dir

#: Bits behind the point in roots, and in the numbers of the inverse iteration.
_ROOT_BITS, _SOLVE_BITS = 64, 320
#: Sums of products are added up in two parts, so that they stay exact whatever their size.
_CUT = 10 ** 28


@dataclass
class Whitening:
    """What whitening a vector takes: n and sums of the fit list, components as columns, their eigenvalues and share of the trace."""
    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and x, the vector times ``scale`` rounded down, of every usable row.

    Rows go whose vector is null or empty, holds a null, NaN or infinite entry or
    one too large for a long, or has another length than most vectors (of two
    lengths equally common, the greater stays).
    """
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) * scale < 2.0 ** 63, F.lit(False)))
    rows = embeddings.select("vec_id", F.when(usable, scaled).alias("x")).where("size(x) > 0")
    length = rows.groupBy(F.size("x").alias("length")).count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    return rows.join(F.broadcast(length), F.size("x") == F.col("length"), "left_semi")


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _products(x: np.ndarray) -> np.ndarray:
    """x'x of whole numbers, exactly: in double precision where all sums fit it, else with Python's integers."""
    if float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2 ** 53:
        return (x.T.astype("f8") @ x.astype("f8")).astype("i8").astype(object)
    return x.astype(object).T @ x.astype(object)


def scatter(fit: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """n, the sums of the entries and the sums of their products, over all vectors ``x`` (all of one length)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                found = _products(np.column_stack([np.ones(len(x), dtype="i8"), x]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.tril_indices(len(total))
            high, low = zip(*(divmod(int(v), _CUT) for v in total[i, j]))
            whole = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, high), whole), pa.array(map(Decimal, low), whole)],
                names=["i", "j", "high", "low"])

    cells = (fit.select("x").mapInArrow(sums, "i int, j int, high decimal(38,0), low decimal(38,0)")
                .groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())  # one for each two dimensions
    size = 1 + max((c.i for c in cells), default=0)
    total = [[0] * size for _ in range(size)]
    for c in cells:
        total[c.i][c.j] = total[c.j][c.i] = int(c.high) * _CUT + int(c.low)
    return total[0][0], total[0][1:], [row[1:] for row in total[1:]]


# ------------------------------------------------------------------ the characteristic polynomial
def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``."""
    small = [p for p in range(2, isqrt(top) + 1) if all(p % q for q in range(2, isqrt(p) + 1))]
    found, high = [], top
    while len(found) < count:
        low = max(high - 100_000, 2)
        prime = np.ones(high - low, dtype=bool)
        for p in small:
            prime[max(-low % p, p * p - low):: p] = False
        found += (low + np.flatnonzero(prime)[::-1]).tolist()
        high = low
    return found[:count]


def characteristic_mod(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(xI - matrix) modulo a prime below 2^31, the constant first."""
    h, d = matrix.copy(), len(matrix)
    for k in range(1, d - 1):  # similar steps that clear all below the first subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + int(pivots[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    poly = np.zeros((d + 1, d + 1), dtype="i8")  # row k: of the leading k by k part
    poly[0, 0] = 1
    for k in range(d):
        poly[k + 1, 1:] = poly[k, :-1]
        weight, weights = 1, np.zeros(k + 1, dtype="i8")
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * weight % p
            weight = weight * int(h[i, i - 1]) % p if i else 0
        poly[k + 1] = (poly[k + 1] - (weights[:, None] * poly[:k + 1] % p).sum(axis=0)) % p
    return poly[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - matrix) for a matrix of integers without negative eigenvalues, the constant first."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    largest = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))  # of the coefficients, by the means of the roots
    primes = primes_below(1 << 31, largest.bit_length() // 30 + 2)
    given = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(given.value, dtype=object)
        for batch in batches:
            some = batch.column("p").to_pylist()
            found = [characteristic_mod((exact % p).astype("i8"), p) for p in some]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], names=["p", "residues"])

    tasks = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    modulus, out = 1, [0] * (d + 1)
    for row in tasks.mapInArrow(residues, "p bigint, residues array<bigint>").collect():
        inverse = pow(modulus, -1, row.p)
        out = [c + modulus * ((r - c) * inverse % row.p) for c, r in zip(out, row.residues)]
        modulus *= row.p
    return [c - modulus if 2 * c > modulus else c for c in out]


# ------------------------------------------------------------------ roots and components
def roots_above(poly: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``at``, repeated ones counted each."""
    shifted = list(poly)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, bits: int = _ROOT_BITS) -> list[int]:
    """The ``count`` largest roots times 2^bits, rounded up, falling and repeated as often as they occur."""
    d = len(poly) - 1
    scaled = [c << (bits * (d - k)) for k, c in enumerate(poly)]
    top = 1 << (max(0, -poly[d - 1]).bit_length() + bits + 1)  # no root exceeds the sum of all

    def value(at: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * at + c
        return total

    found: list[int] = []
    while (k := len(found)) < count:
        # More than k roots lie above low, and no more than k above high.
        high, above_high = (found[-1] - 1, k) if found else (top, 0)
        low, above_low = -1, d
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(scaled, middle)
            else:  # one simple root is left between the two, so the sign tells its side
                at = value(middle)
                above = above_low if at and (at > 0) == (above_low % 2 == 0) else above_high
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found += [high] * min(above_low - k, count - k)
    return found


def null_space(matrix: list[list[int]], root: int, size: int, bits: int = _ROOT_BITS) -> np.ndarray:
    """Orthonormal columns spanning the eigenspace, of ``size`` dimensions, of a root given times 2^bits."""
    one, d = 1 << _SOLVE_BITS, len(matrix)
    a = np.array(matrix, dtype=object) * one
    a[np.arange(d), np.arange(d)] -= root << (_SOLVE_BITS - bits)
    x = np.array(np.random.default_rng(1).integers(-2 ** 60, 2 ** 60, (d, size)), dtype=object) * (one >> 60)
    for _ in range(2):
        rows = np.column_stack([a, x])
        for k in range(d):
            pivot = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1  # an exact root leaves nothing here
            for i in range(k + 1, d):
                if rows[i, k]:
                    rows[i, k:] = rows[i, k:] - rows[k, k:] * rows[i, k] // rows[k, k]
        for k in range(d - 1, -1, -1):
            x[k] = (rows[k, d:] - rows[k, k + 1:d] @ x[k + 1:] // one if k < d - 1 else rows[k, d:]) * one // rows[k, k]
        for j in range(size):  # full precision is kept for the next step
            for i in range(j):
                x[:, j] = x[:, j] - x[:, i] * (x[:, i] @ x[:, j]) // (x[:, i] @ x[:, i])
            x[:, j] = x[:, j] * one // (isqrt(int(x[:, j] @ x[:, j])) or 1)
    return np.array([[float(v / one) for v in row] for row in x])


def fit(spark: SparkSession, vectors: DataFrame, most: int = 4) -> Whitening | None:
    """The whitening of distinct vectors ``x``: up to ``most`` components with positive variance; None without any."""
    n, sums, products = scatter(vectors)
    d = len(sums)
    matrix = [[n * products[i][j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]  # n^2 times the covariance
    trace = sum(matrix[i][i] for i in range(d))
    if not trace:
        return None
    roots = [r for r in largest_roots(characteristic_polynomial(spark, matrix), min(most, d)) if r > 0]
    columns = [null_space(matrix, root, roots.count(root)) for root in dict.fromkeys(roots)]
    values = [r / (n * n << _ROOT_BITS) for r in roots]
    return Whitening(n, sums, np.column_stack(columns), np.array(values), np.array([r / (trace << _ROOT_BITS) for r in roots]))


def _whitened(model: Whitening, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """The components' coordinates of each vector, and n^2 times its squared distance from the mean (null beyond a long)."""
    largest = model.n * int(np.abs(x.astype("f8")).max(initial=0)) + max(map(abs, model.sums))
    exact = "i8" if largest < 2 ** 62 and largest ** 2 * x.shape[1] < 2 ** 63 else object
    centred = x.astype(exact) * model.n - np.array(model.sums, dtype=exact)
    distance = (centred * centred).sum(axis=1).tolist()
    coordinates = (centred / model.n).astype("f8") @ model.components / np.sqrt(model.eigenvalues)
    return coordinates, [v if v < 2 ** 63 else None for v in distance]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity."""
    k = len(model.eigenvalues)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                z = _whitened(model, _matrix(batch.column("x")))[0]
                z = np.column_stack([np.ones(len(z)), z])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((k + 1) ** 2)
    for c in cells:
        total[c.cell] = c.value
    total = total.reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(embeddings: DataFrame, most: int = 4, scale: int = 256) -> DataFrame:
    """Each usable vector's coordinates on the components of largest variance, scaled to variance one.

    One row per vector and component: vec_id, component (from 1), n (vectors in
    the fit list), deviation, whitened, explained (the component's share of all
    variance) and identity_error (one value for all). The fit list has each
    distinct vector once. deviation is n^2 times the squared distance from the
    mean, null where a long can't hold it. See ``whole_vectors`` for the rows that
    are left out. Directions without variance are no components, so vectors that
    are all equal give no rows.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    rows = whole_vectors(embeddings, scale).checkpoint()
    distinct = rows.select("x").distinct().checkpoint()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit(spark, distinct, most)
    if model is None:
        return spark.createDataFrame([], schema)
    error, k = identity_error(distinct, model), len(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z, deviation = _whitened(model, _matrix(batch.column("x")))
                each = np.repeat(np.arange(len(z)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").cast(pa.int64()).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(z))),
                     pa.array(np.full(len(each), model.n)), pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array(z.ravel()),
                     pa.array(np.tile(model.explained, len(z))), pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
