"""Whiten embeddings: uncorrelated components of variance 1, largest variance first.

Spark adds up the mean and then the covariance, centred before multiplying. What
reaches the driver is one matrix of the vectors' width, whatever their number.
There the leading eigenvectors are found by slicing the spectrum:

* The signs of the pivots of an LDL' factorization of ``covariance - shift`` tell
  how many eigenvalues lie above ``shift``. Bisection by such counts puts each
  wanted eigenvalue into an interval of its own.
* Rayleigh quotient iteration then finds it with its vector; the number of right
  digits triples with each step.
* Two more counts, just below and just above, certify that it is the eigenvalue
  of that rank and that none was passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.tables import column, free_name, read_table, stored

EPS = np.finfo(float).eps
PIVOT_RATIO = (1 + 17**0.5) / 8  # below it a pair of rows is the better pivot
SMALLEST_SHARE = 1e-12  # of the variance; a component with less is rounding, not data


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` exceed ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    nothing = len(matrix) * EPS * EPS * max(1e-300, np.abs(rest).max(initial=0))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        at = int(diagonal.argmax())
        largest = int(np.abs(rest).argmax())
        row, col = divmod(largest, len(rest))
        if abs(rest[row, col]) <= nothing:
            break
        if diagonal[at] >= PIVOT_RATIO * abs(rest[row, col]):
            pivot = [at]
            above += int(rest[at, at] > 0)
        else:
            pivot = [row, col]
            above += 1  # its determinant is negative: one eigenvalue on each side
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return above


def _rayleigh(matrix: np.ndarray, start: float, tolerance: float, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenpair of ``matrix`` by Rayleigh quotient iteration, from a few steps with the fixed shift ``start`` on."""
    same = np.eye(len(matrix))
    vector = random.normal(size=len(matrix))
    shift = start
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * same, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + tolerance) * same, vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
            break
        if turn > 1:
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    random = np.random.default_rng(seed)
    bound = np.abs(matrix).sum(axis=1).max(initial=0) * (1 + 8 * EPS) + EPS
    counts = {bound: 0, -bound: len(matrix)}
    narrow = 16 * EPS * bound * max(1, len(matrix)) ** 0.5

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], []
    left = matrix.copy()  # with the found eigenvalues moved out of the way, below all others
    for rank in range(1, min(wanted, len(matrix)) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= rank)
            high = min(s for s, n in counts.items() if n < rank)
            alone = counts[low] == rank and counts[high] == rank - 1
            if high - low > narrow and not alone:
                count((low + high) / 2)
                continue
            value, vector = _rayleigh(left, (low + high) / 2, narrow / 2, random)
            if high - low <= narrow or (count(value - narrow) >= rank and count(value + narrow) < rank):
                break
            count((low + high) / 2)  # it ran to a neighbour: start nearer
        left -= (value + 2 * bound) * np.outer(vector, vector)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(matrix))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(width: int, centre: np.ndarray | None):
    """Arrow batches of vectors to the sum of each place or, around ``centre``, of each product of two places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width if centre is None else width * width)
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            if centre is None:
                total += rows.sum(axis=0)
            else:
                rows = rows - centre
                total += (rows.T @ rows).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    return run


def _summed(vectors: DataFrame, width: int, centre: np.ndarray | None = None) -> np.ndarray:
    parts = vectors.mapInArrow(_totals(width, centre), "place long, total double")
    found = parts.groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    size = width if centre is None else width * width
    return found.column("total").to_numpy() if len(found) else np.zeros(size)


def covariance(vectors: DataFrame, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums and the covariance, divisor ``n``, of the ``n`` vectors of ``width`` doubles in the only column."""
    sums = _summed(vectors, width)
    products = _summed(vectors, width, sums / max(1, n))
    return sums, products.reshape(width, width) / max(1, n)


@dataclass
class Whitening:
    """A fitted whitening: ``directions`` are unit rows, ``variances`` theirs, ``total`` that of all places."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(1, self.n)) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def usable(vector: Column) -> Column:
    """Whether ``vector`` has entries, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening:
    """Fit up to ``components`` components to all usable vectors.

    If vectors differ in length, those of the commonest length count (of several,
    the longest). Components without variance are left out, so there may be fewer,
    and none for an empty table or for a single vector.
    """
    vector = column(vectors, vector_col).cast("array<double>")
    clean = vectors.select(vector.alias("vector")).where(usable(F.col("vector")))
    lengths = clean.groupBy(F.size("vector").alias("width")).count()
    width, n = lengths.orderBy(F.desc("count"), F.desc("width")).first() or (0, 0)
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, spread = covariance(clean.where(F.size("vector") == width), width, n)
    variances, directions = leading_eigenpairs(spread, components)
    total = float(np.trace(spread))
    rounding = (8 * EPS * np.abs(sums / n).max()) ** 2
    some = variances > max(SMALLEST_SHARE * total, rounding)
    return Whitening(n, sums, directions[some], variances[some], total)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector", name: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened components as an array of doubles in the column ``name``.

    An unusable vector, or one of another length than the model's, gets NULL. If
    ``name`` is taken, an underscore is appended.
    """
    width = len(model.sums)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def projected(rows: pa.Array) -> pa.Array:
        fits = rows.is_valid().to_numpy(zero_copy_only=False)
        found = model.project(_matrix(rows.drop_null(), width))
        ends = np.concatenate([[0], np.cumsum(fits)]) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=pa.array(~fits))

    vector = column(vectors, vector_col).cast("array<double>")
    fitting = F.when(usable(vector) & (F.size(vector) == width), vector)
    return vectors.withColumn(free_name(vectors, name), projected(fitting) if width else F.lit(None).cast("array<double>"))


def identity_error(whitened: DataFrame, components: int, n: int) -> float:
    """The largest entry, by size, of the covariance of whitened vectors minus the identity."""
    if not components:
        return 0.0
    _, spread = covariance(whitened, components, n)
    return float(np.abs(spread - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``, taken in steps of 1/64.

    ``deviation`` is the exact squared distance of a vector from the mean, times
    the square of the number of vectors; NULL if it exceeds 64 bits.
    """
    vectors = read_table(spark, source_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    vectors = stored(vectors.select("vec_id", steps.alias("vector")), "embedding-steps")
    model = fit_whitening(vectors)
    n = F.lit(model.n).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums]).cast("array<bigint>")

    def added(total: Column, off: Column) -> Column:
        return F.try_add(total, F.try_multiply(off, off))

    off_mean = F.zip_with("vector", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(off_mean, F.lit(0).cast("long"), added)
    whitened = stored(
        whiten(vectors, model).where("whitened IS NOT NULL").select("vec_id", deviation.alias("deviation"), "whitened"), "whitened"
    )
    error = identity_error(whitened.select("whitened"), len(model.variances), model.n)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
