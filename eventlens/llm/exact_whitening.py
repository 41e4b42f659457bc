"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Entries become integers, so the scatter matrix ``n * sum(x x') - sum(x) sum(x)'`` is an exact
integer matrix, ``n * n`` times the covariance. Its characteristic polynomial is computed
modulo many primes, each by a reduction to Hessenberg form, in Spark tasks; Chinese
remaindering joins them to the integer coefficients. All roots of a symmetric matrix are real,
so the sign changes of the shifted polynomial count the roots above any point exactly, and
halving intervals isolates the largest ones as far as wanted. Their vectors span null spaces,
found by inverse iteration in decimal arithmetic of high precision, also where eigenvalues are
very close. Of an eigenvalue that occurs several times, any orthonormal vectors are taken.

Vectors that are null, hold a null, a non-finite entry or one of 2**30 or more, or that differ
in length from most others are dropped (of equally frequent lengths the shortest stays).
Components without variance do not exist: an empty table, a single vector or equal vectors give
no rows. Repeated vectors and ids count and return as often as they occur.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.tables import stored

#: An entry c becomes floor(SCALE * c). A constant added to all entries changes nothing below.
SCALE = 1024
LARGEST = float(1 << 30)
#: Bits after the point to which roots are isolated, and digits of the vectors' arithmetic.
ROOT_BITS, DIGITS = 64, 80
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def integer_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(rows, lengths, entries): the usable vectors' places, their lengths and all their integer entries."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)  # a null entry becomes NaN
    owner = np.repeat(np.arange(len(vectors)), lengths)
    with np.errstate(invalid="ignore"):
        bad = np.bincount(owner, ~(np.abs(entries) < LARGEST), len(vectors)) > 0
    good = ~bad & (lengths > 0)
    return np.flatnonzero(good), lengths[good], np.floor(entries[good[owner]] * SCALE).astype(np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """x'x, exact."""
    if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2 ** 53:
        y = x.astype(float)
        return (y.T @ y).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length: how many vectors (place -1), sums by dimension, sums of products."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        _, lengths, entries = integer_vectors(batch.column(0))
        owner = np.repeat(lengths, lengths)
        for d in np.unique(lengths).tolist():
            x = entries[owner == d].reshape(-1, d)
            found = np.concatenate([[len(x)], x.sum(0).astype(object), _products(x)[np.triu_indices(d)]])
            totals[d] = totals[d] + found if d in totals else found
    for d, found in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), d, np.int32)), pa.array(np.arange(len(found), dtype=np.int32) - 1),
             pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0))], ["length", "place", "total"])


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """(n, sums, scatter matrix) of a column of vectors, in Python integers."""
    totals = stored(vectors.mapInArrow(_sums, "length int, place int, total decimal(38,0)")
                    .groupBy("length", "place").agg(F.sum("total").alias("total")), "vector_sums")
    most = totals.where("place = -1").orderBy(F.desc("total"), "length").first()
    if most is None:
        return 0, [], np.zeros((0, 0), object)
    d, n = most["length"], int(most["total"])
    rows = totals.where((F.col("length") == d) & (F.col("place") >= 0)).orderBy("place").toArrow()["total"].to_pylist()
    found = [int(v) for v in rows]
    sums, matrix = np.array(found[:d], object), np.zeros((d, d), object)
    matrix[np.triu_indices(d)] = found[d:]
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    return n, found[:d], n * matrix - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide all numbers below 3 * 10**9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo ``p``, the constant one first."""
    h, d = matrix.copy(), len(matrix)
    for k in range(1, d - 1):  # similar matrix with zeros below its second diagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        i = k + int(pivots[0])
        h[[k, i]] = h[[i, k]]
        h[:, [k, i]] = h[:, [i, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        for row, factor in enumerate(factors.tolist(), k + 1):
            if factor:
                h[:, k] = (h[:, k] + factor * h[:, row]) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        along = 1
        for i in range(k, 0, -1):
            leading[k] = (leading[k] - int(h[i - 1, k - 1]) * along % p * leading[i - 1] % p) % p
            along = along * int(h[i - 1, i - 2]) % p if i > 1 else along
    return leading[d]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x I - matrix) for a positive semidefinite matrix, the constant
    one first. Spark tasks work on the primes."""
    d, trace = len(matrix), int(np.trace(matrix))
    # the k-th coefficient is largest if all eigenvalues are equal
    bound = 2 * max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)) + 1
    primes = primes_for(bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo((matrix % p).astype(np.int64), p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
             .mapInArrow(run, "p long, rest array<long>").toArrow())
    product = math.prod(primes)
    total = np.zeros(d + 1, object)
    for p, rest in zip(found["p"].to_pylist(), found["rest"].to_pylist()):
        other = product // p
        total = (total + other * pow(other, -1, p) * np.array(rest, object)) % product
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, for a polynomial with real roots only: as many as the
    coefficients around that point change sign."""
    c, d = list(polynomial), len(polynomial) - 1
    for i in range(d if point else 0):
        for j in range(d - 1, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], highest: int, most: int) -> list[tuple[int, int]]:
    """(root, times) of the largest positive roots, ``most`` in all, as integers in units of
    2**-ROOT_BITS. Roots that agree to the last bit count as one."""
    d = len(polynomial) - 1
    fine = [c << ROOT_BITS * (d - i) for i, c in enumerate(polynomial)]  # its roots are in those units
    found: list[tuple[int, int]] = []
    open_ = [(0, (highest + 1) << ROOT_BITS, roots_above(fine, 0), 0)]
    while open_ and sum(n for _, n in found) < most:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((high, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(fine, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, root: int, times: int) -> list[np.ndarray]:
    """``times`` orthonormal vectors that ``matrix`` stretches by ``root``, by inverse iteration."""
    d = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        value = Decimal(root) / (1 << ROOT_BITS)
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object) - np.diag([value] * d)
        least = value * Decimal(10) ** (10 - DIGITS)
        order = list(range(d))
        for k in range(d):
            i = max(range(k, d), key=lambda r: abs(a[r, k]))
            a[[k, i]] = a[[i, k]]
            order[k], order[i] = order[i], order[k]
            if abs(a[k, k]) < least:  # the matrix is singular as far as the digits tell
                a[k, k] = least
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        out: list[np.ndarray] = []
        for start in range(times):
            v = np.array([Decimal(1 + (i * (start + 2) + start) % 7) for i in range(d)], object)
            for _ in range(4):
                v = v[order]
                for k in range(1, d):
                    v[k] -= a[k, :k] @ v[:k]
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k + 1 < d else 0)) / a[k, k]
                for _ in range(2):
                    v = v / (v @ v).sqrt()
                    for u in out:
                        v = v - (u @ v) * u
                v = v / (v @ v).sqrt()
            out.append(v)
        return [v.astype(float) for v in out]


def whitened(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """One row per usable vector of ``embeddings`` (vec_id, embedding) and component, the ``most``
    strongest ones: the vector's coordinate in units of the component's deviation, the component's
    share of the variance, the vector's squared distance from the mean (times n * n; null if
    beyond a long), and how far the coordinates' covariance is from the identity at most."""
    spark = embeddings.sparkSession
    n, sums, matrix = scatter(embeddings.select("embedding"))
    trace = int(np.trace(matrix)) if n else 0
    if not trace:
        return spark.createDataFrame([], RESULT)
    roots = largest_roots(characteristic_polynomial(spark, matrix), trace, most)
    vectors = np.array([v for root, times in roots for v in null_vectors(matrix, root, times)][:most])
    values = np.array([root / (1 << ROOT_BITS) for root, times in roots for _ in range(times)][:most])
    axes, d = vectors.T / np.sqrt(values), len(matrix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, entries = integer_vectors(batch.column(1))
            x = entries[np.repeat(lengths, lengths) == d].reshape(-1, d)
            widest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
            if widest * widest * d >= 1 << 63:
                x = x.astype(object)
            off = n * x - np.array(sums, x.dtype)
            squares = [int(v) if v < 1 << 63 else None for v in (off * off).sum(1).tolist()]
            placed = off.astype(float) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[lengths == d])), pa.array(squares, pa.int64()),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), placed.ravel())],
                ["vec_id", "deviation", "placed"])

    rows = stored(embeddings.select(F.col("vec_id").cast("long"), "embedding")
                  .mapInArrow(run, "vec_id long, deviation long, placed array<double>"), "whitened_vectors")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    found = rows.agg(*(F.covar_pop(F.col("placed")[i], F.col("placed")[j]) for i, j in pairs)).first()
    error = max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))
    explained = F.array(*(F.lit(float(v) / trace) for v in values))
    return (rows.select("vec_id", "deviation", F.posexplode("placed").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("at")].alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
