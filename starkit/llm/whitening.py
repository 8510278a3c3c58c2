"""Whitening of embeddings along exactly computed principal components.

Entries become whole numbers, so their sums and products over all rows are exact and do not depend on
how rows are spread.  From the integer scatter matrix follow, in turn,

* its characteristic polynomial modulo many primes, by reduction to Hessenberg form, one prime at a
  time in Spark tasks, and the polynomial's whole coefficients by Chinese remaindering;
* its eigenvalues: all roots are real, so the sign changes of the polynomial's coefficients, moved to
  start at t, count the roots above t exactly, and halving intervals isolates each root;
* the null space of the matrix less each root, by inverse iteration with many digits.

Only sums reach the driver, a number for each pair of dimensions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, table

OFFSET = 100_000
_LARGEST = 2.0 ** 40
_ROOT_BITS = 120
_DIGITS = 80


@dataclass(frozen=True)
class Whitening:
    """n vectors with these sums; components as rows of unit length, their variances and shares of the whole variance."""
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def usable(vector: Column) -> Column:
    """Vectors that are there and hold finite entries only."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whole_numbers(entries: np.ndarray) -> np.ndarray:
    """floor(1024 * entry); entries beyond 2**30 count as that."""
    return np.clip(np.floor(1024 * entries.astype(np.float64)), -_LARGEST, _LARGEST).astype(np.int64)


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows as exact Python integers."""
    most = int(np.abs(rows).max(initial=1))
    step = (1 << 53) // (most * most)
    if not step:
        rows = rows.astype(object)
        return rows.T @ rows
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), step):  # so few rows that doubles hold every sum exactly
        part = rows[start:start + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def exact_sums(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, sums of products) of the usable vectors' whole numbers, without the offset.

    The most frequent length counts, of equally frequent ones the greatest.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            column = batch.column(0)
            lengths = np.diff(column.offsets.to_numpy())
            starts = column.offsets.to_numpy()[:-1]
            entries = column.values.to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                rows = whole_numbers(entries[starts[lengths == size][:, None] + np.arange(size)])
                rows = np.hstack((np.ones((len(rows), 1), np.int64), rows))
                totals[size] = totals[size] + _products(rows)
        for size, total in totals.items():
            down, across = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(down), size, np.int32)), pa.array(down.astype(np.int32)), pa.array(across.astype(np.int32)),
                 pa.array([str(v) for v in total[down, across]])], ["size", "i", "j", "total"])

    sums = (vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>"))
            .mapInArrow(partial, "size int, i int, j int, total string")
            .groupBy("size", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    counts = {r["size"]: int(r["total"]) for r in sums.where("i = 0 AND j = 0").collect()}
    size = max(counts, key=lambda s: (counts[s], s), default=0)
    matrix = np.zeros((size + 1, size + 1), object)
    for r in sums.where(F.col("size") == size).collect() if size else ():
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = int(r["total"])
    return int(matrix[0, 0]), matrix[0, 1:], matrix[1:, 1:]


# --- Characteristic polynomial ------------------------------------------------------


def _is_prime(n: int) -> bool:
    """Exact for odd numbers below 2**32: these three bases leave no composite."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(base, odd, n) == 1 or any(pow(base, odd << i, n) == n - 1 for i in range(twos)) for base in (2, 7, 61))


def _primes(bits: float) -> list[int]:
    """The greatest primes below 2**31 whose product has more than `bits` bits."""
    found, n = [], (1 << 31) - 1
    while 30.9 * len(found) <= bits:
        if _is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo p of det(x - matrix), constant first, by way of Hessenberg form."""
    h = np.array(matrix % p, np.int64)
    size = len(h)
    for m in range(1, size - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        other = m + int(pivots[0])
        h[[m, other]] = h[[other, m]]
        h[:, [m, other]] = h[:, [other, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k block.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
            if not below:
                break
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[:k + 1] % p).sum(axis=0)) % p
    return blocks[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Whole coefficients of det(x - matrix), constant first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    mean = 1 + int(np.trace(matrix)) // size  # no coefficient exceeds (1 + mean eigenvalue) ** size
    primes = _primes(size * (math.log2(1 + mean) + 1) + 2)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "c": [polynomial_modulo(matrix, int(p)) for p in batch["p"]]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
             .mapInPandas(residues, "p long, c array<long>").collect())
    whole = math.prod(primes)
    totals = [0] * (size + 1)
    for p, values in found:
        unit = whole // p * pow(whole // p, -1, p)
        totals = [total + value * unit for total, value in zip(totals, values)]
    return [(total + whole // 2) % whole - whole // 2 for total in totals]


# --- Roots and components -----------------------------------------------------------


def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots exceed t, each as often as it occurs, if all roots are real."""
    moved = list(polynomial)
    for start in range(len(moved) - 1):
        for i in range(len(moved) - 2, start - 1, -1):
            moved[i] += t * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The greatest positive roots, falling and as often as they occur, each as the last whole number below it."""

    def value(t: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * t + c
        return total

    top = 1 - polynomial[-2]  # above the sum of all roots
    found = []
    for rank in range(1, min(most, roots_above(polynomial, 0)) + 1):
        low, high, above_low, above_high = 0, top, roots_above(polynomial, 0), 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # alone in the interval: the sign tells on which side it is
                at = value(middle)
                above = above_high + (at != 0 and (at < 0) == (above_high % 2 == 0))
            else:
                above = roots_above(polynomial, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(low)
    return found


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that matrix only scales, by about root, at right angles to the others."""
    size = len(matrix)
    lu = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    lu[np.diag_indices(size)] -= root
    order = list(range(size))
    tiny = Decimal(10) ** (lu[0, 0].adjusted() - _DIGITS)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(lu[i, k]))
        lu[[k, pivot]] = lu[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        if not lu[k, k]:
            lu[k, k] = tiny
        lu[k + 1:, k] = lu[k + 1:, k] / lu[k, k]
        lu[k + 1:, k + 1:] = lu[k + 1:, k + 1:] - lu[k + 1:, k][:, None] * lu[k, k + 1:]
    vector = np.array([Decimal(int(v)) for v in np.random.default_rng(seed).integers(1, 1 << 30, size)], object)
    for _ in range(4):
        vector = vector[order]
        for k in range(size):
            vector[k + 1:] = vector[k + 1:] - lu[k + 1:, k] * vector[k]
        for k in range(size - 1, -1, -1):
            vector[k] = vector[k] / lu[k, k]
            vector[:k] = vector[:k] - lu[:k, k] * vector[k]
        vector = vector / max(abs(v) for v in vector)
        for other in others:
            vector = vector - other * (other @ vector)
        vector = vector / (vector @ vector).sqrt()
    return vector if max(vector, key=abs) > 0 else -vector


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Principal components of all usable vectors; fewer than asked for where the others have no variance.

    Covariances divide by the number of vectors.  Vectors of another length than most have are left out.
    """
    n, sums, products = exact_sums(vectors, vector_col)
    scatter = n * products - np.outer(sums, sums)
    spread = int(np.trace(scatter)) if len(scatter) else 0
    if not spread:
        return Whitening(n, sums.tolist(), np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    scale = max(0, _ROOT_BITS - spread.bit_length())
    finer = [c << scale * (len(scatter) - i) for i, c in enumerate(polynomial)]
    found, variances, shares = [], [], []
    with localcontext(prec=_DIGITS):
        for i, root in enumerate(largest_roots(finer, components)):
            exact = Decimal(2 * root + 1) / (2 << scale)
            found.append(null_vector(scatter, exact, found, i))
            variances.append(float(exact / n / n))
            shares.append(float(exact / spread))
    return Whitening(n, sums.tolist(), np.array(found, np.float64), np.array(variances), np.array(shares))


# --- Whitened vectors ---------------------------------------------------------------


def _whitened(model: Whitening, rows: np.ndarray) -> tuple[list[int | None], np.ndarray]:
    """(squared distance from the mean times n squared, None beyond a long; whitened coordinates) of each row."""
    small = (int(np.abs(rows).max(initial=0)) * model.n + max(map(abs, model.sums), default=0)) < 1 << 62
    kind = np.int64 if small else object
    centred = rows.astype(kind) * model.n - np.array(model.sums, kind)
    real = centred.astype(np.float64)
    if small and (real ** 2).sum(axis=1).max(initial=0) < 9e18:
        deviation = (centred ** 2).sum(axis=1).tolist()
    else:
        exact = (centred.astype(object) ** 2).sum(axis=1).tolist()
        deviation = [d if d < 1 << 63 else None for d in exact]
    return deviation, real / model.n @ model.components.T / np.sqrt(model.variances)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of vectors plus deviation and whitened, one coordinate for each component.

    deviation is the exact sum over dimensions of (n * x - sum of x) ** 2, null where a long cannot hold it.
    Input columns of these names are replaced.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def coordinates(column: pd.Series) -> pd.DataFrame:
        rows = whole_numbers(np.stack(column.to_list())) if len(column) else np.zeros((0, len(model.sums)), np.int64)
        deviation, whitened = _whitened(model, rows)
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list(whitened)})

    result = free_name(vectors, "_whitening")
    fitting = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == len(model.sums)))
    return (fitting.withColumn(result, coordinates(F.col(vector_col).cast("array<double>")))
            .withColumns({name: F.col(f"{result}.{name}") for name in ("deviation", "whitened")}).drop(result))


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened coordinates and the identity."""
    size = len(model.components)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    if not pairs:
        return 0.0
    products = [F.sum(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]
    totals = whitened.select("whitened").agg(*[p.alias(f"c{k}") for k, p in enumerate(products)]).first()
    return max(abs(total / model.n - (i == j)) for total, (i, j) in zip(totals, pairs))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along up to eight components, one row for each."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    whitened = whiten(vectors, model)
    error = identity_error(whitened, model)
    shares = F.array(*[F.lit(float(share)) for share in model.shares]).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
