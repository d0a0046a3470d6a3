"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the spectrum of the vectors it has seen: eigenvalues and
eigenvectors of their scatter around the running mean. One more vector changes
the scatter by a rank-one matrix, whose effect on the spectrum follows from the
roots of a secular equation. The tasks' spectra are combined in a tree, again by
rank-one updates. The resulting basis is close to the eigenvectors; one more pass
projects the exact covariance onto it and solves that small problem, which
removes all rounding gathered on the way (Rayleigh-Ritz).

Driver and tasks hold matrices as wide as one vector, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize

COMPONENTS = 16
STEPS = 64  # fixed-point steps for each unit of an entry
ORIGIN = 1_000_000
EPSILON = np.finfo(float).eps
NEAR_ROOT = 1e-13  # the last pass over the data removes what this leaves
FAN_IN = 16
VECTORS_PER_TASK = 20_000
STATE = "part long, n long, sums binary, values binary, vectors binary"


@dataclass
class Spectrum:
    """``n`` vectors with their sum per dimension (exact) and the eigenpairs of
    their scatter; eigenvalues ascend, eigenvectors are columns."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, dtype=np.int64), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        """One more vector of whole numbers."""
        if self.n:
            away = x - self.sums / self.n
            self._update(away, self.n / (self.n + 1))
        self.n += 1
        self.sums = self.sums + x

    def merge(self, other: Spectrum) -> None:
        """All vectors of ``other``: its eigenpairs and the distance of the means are rank-one updates."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._update(vector, value)
        if self.n and other.n:
            away = other.sums / other.n - self.sums / self.n
            self._update(away, self.n * other.n / (self.n + other.n))
        self.n += other.n
        self.sums = self.sums + other.sums

    def _update(self, vector: np.ndarray, weight: float) -> None:
        """Spectrum of the scatter plus ``weight`` times the vector's outer product."""
        self.values, self.vectors = rank_one(self.values, self.vectors, self.vectors.T @ vector, weight)

    def row(self, part: int) -> tuple:
        return part, self.n, self.sums.tobytes(), self.values.tobytes(), np.ascontiguousarray(self.vectors).tobytes()

    @classmethod
    def of(cls, row) -> Spectrum:
        sums, values = np.frombuffer(row.sums, dtype=np.int64), np.frombuffer(row.values)
        return cls(row.n, sums, values, np.frombuffer(row.vectors).reshape(len(values), len(values)))


def rank_one(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``V (diag(values) + weight z z') V'``; ``values`` ascend, ``weight`` is positive."""
    z = z * np.sqrt(weight)
    small = 8 * EPSILON * max(values[-1], z @ z)
    if z @ z <= small:
        return values, vectors
    z, vectors = deflate(values, vectors, z, small)
    open_ = np.abs(z) * np.linalg.norm(z) > small
    poles = values[open_]
    near, shift = secular_roots(poles, z[open_])
    # gaps[i, j] = poles[i] - root[j], from the pole next to the root, so that no digits cancel.
    gaps = (poles[:, None] - poles[near]) - shift
    # The z that has exactly these roots, whose eigenvectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    ratio = gaps / between
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[open_])
    turn = exact[:, None] / gaps
    turn /= np.linalg.norm(turn, axis=0)
    values, turned = values.copy(), vectors.copy()
    values[open_] = poles[near] + shift
    turned[:, open_] = vectors[:, open_] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], turned[:, order]


def deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, small: float) -> tuple[np.ndarray, np.ndarray]:
    """Of eigenvalues that are equal up to rounding, let one carry all of their
    part of ``z``: the others then stay as they are."""
    same = np.flatnonzero(np.diff(values) <= small)
    if len(same):
        z, vectors = z.copy(), vectors.copy()
    for i in same:
        length = np.hypot(z[i], z[i + 1])
        if length > 0 and z[i]:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    return z, vectors


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z_i^2 / (pole_i - x))``, one above each pole: the place
    of the pole next to each, and the distance from it."""
    n, squares = len(poles), z * z
    width = np.append(np.diff(poles), squares.sum())
    rows = np.arange(n)
    if n > 1:  # the sign in the middle of the gap tells which pole is next
        middle = poles[:, None] - poles - width / 2
        left = 1 + (squares[:, None] / middle).sum(axis=0) >= 0
        left[-1] = True
    else:
        left = np.ones(1, dtype=bool)
    near = np.where(left, rows, np.minimum(rows + 1, n - 1))
    away = poles[:, None] - poles[near]
    low, high = np.where(left, 0.0, -width / 2), np.where(left, np.where(rows == n - 1, width, width / 2), 0.0)
    lower = np.where(rows[:, None] <= rows, squares[:, None], 0.0)
    upper = squares[:, None] - lower
    at, last = (low + high) / 2, rows == n - 1
    own, other = poles - poles[near], np.append(poles[1:], 0.0) - poles[near]
    for _ in range(60):
        parts = 1 / (away - at)
        under, over = np.einsum("ij,ij->j", lower, parts), np.einsum("ij,ij->j", upper, parts)
        value = 1 + under + over
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        done = (np.abs(value) <= NEAR_ROOT * (1 + np.abs(under) + np.abs(over))) | (high - low <= NEAR_ROOT * np.abs(at))
        if done.all():
            break
        # Both sides as one pole each, with the right value and slope here: a quadratic equation.
        parts *= parts
        under_slope, over_slope = np.einsum("ij,ij->j", lower, parts), np.einsum("ij,ij->j", upper, parts)
        a, b = own - at, other - at
        p, q = under_slope * a * a, over_slope * b * b  # nothing lies over the last pole
        c = value - under_slope * a - over_slope * b
        # c + p / (a - step) + q / (b - step) = 0
        half = (c * (a + b) + p + q) / 2
        rest = c * a * b + p * b + q * a
        root = np.sqrt(np.maximum(half * half - c * rest, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(last, a + p / c, np.where(half > 0, rest / (half + root), (half - root) / c))
        step = np.where(done, 0.0, step)
        new = at + step
        at = np.where(np.isfinite(new) & (new > low) & (new < high) | done, new, (low + high) / 2)
    return near, at


def fixed_point(vector: Column) -> Column:
    """Entries in whole steps of 1/64, moved up by a million."""
    return F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + ORIGIN)


def usable(vector: Column) -> Column:
    """Whether all entries are there and finite; an empty vector is not usable."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def find_spectrum(fit: DataFrame, width: int) -> Spectrum | None:
    """Spectrum of all vectors ``x`` of ``fit``: one per task, combined in a tree."""
    def gather(batches):
        seen, part = Spectrum.empty(width), 0
        for batch in batches:
            for x, part in zip(batch["x"], batch["part"]):
                seen.add(np.asarray(x))
        if seen.n:
            yield pd.DataFrame([seen.row(int(part))], columns=names)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = [Spectrum.of(row) for row in group.sort_values("part").itertuples(index=False)]
        for other in others:
            first.merge(other)
        return pd.DataFrame([first.row(int(group["part"].min()) // FAN_IN)], columns=names)

    names = [c.split()[0] for c in STATE.split(", ")]
    # Vectors are small and dear to add, so they are dealt by number, not by bytes.
    tasks = max(fit.sparkSession.sparkContext.defaultParallelism, fit.count() // VECTORS_PER_TASK)
    states = materialize(fit.repartition(tasks).select("x", F.spark_partition_id().alias("part")).mapInPandas(gather, STATE))
    while states.count() > 1:
        states = materialize(states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, STATE))
    return next((Spectrum.of(row) for row in states.collect()), None)  # one row


def scatter_along(fit: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over ``fit`` of the centred vectors' outer products, in the coordinates
    of ``basis``. Tasks add up their rows; the result is as wide as the basis."""
    sent = fit.sparkSession.sparkContext.broadcast((mean, basis))
    width = basis.shape[1]

    def add(batches):
        mean, basis = sent.value
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                along = (np.stack(batch["x"]) - mean) @ basis
                total += along.T @ along
        yield pd.DataFrame({"place": np.arange(width * width), "value": total.ravel()})

    sums = fit.select("x").mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[sums["place"]] = sums["value"]
    return total.reshape(width, width)


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``:
    every usable vector along the leading components, with unit variance.

    Vectors that are null, empty or hold a null or non-finite entry are left out,
    and so are those whose length is not the table's most frequent one. Copies of
    a vector count once in the fit, and each gets its rows. Components along which
    nothing varies do not exist: equal vectors alone give an empty result, as does
    an empty table. ``deviation`` is null where it exceeds a long. Null and
    repeated ids pass through; other columns are ignored.
    """
    spark = rows.sparkSession
    good = rows.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("v")).where(usable(F.col("v")))
    width = good.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    good = good.where(F.size("v") == F.lit(width)).select("vec_id", fixed_point(F.col("v")).alias("x"))
    fit = materialize(good.select("x").distinct())
    rough = find_spectrum(fit, width or 0)
    n, sums = (rough.n, rough.sums) if rough else (0, np.zeros(0, dtype=np.int64))
    values, explained, axes, error = np.zeros(0), np.zeros(0), np.zeros((width or 0, 0)), 0.0
    if n > 1:
        basis = np.linalg.qr(rough.vectors)[0]
        values, turn = np.linalg.eigh(scatter_along(fit, sums / n, basis) / n)
        leading = [i for i in np.argsort(-values)[:components] if values[i] > width * EPSILON * values.max()]
        explained, axes = values[leading] / values.sum(), basis @ turn[:, leading] / np.sqrt(values[leading])
        if leading:
            error = float(np.abs(scatter_along(fit, sums / n, axes) / n - np.eye(len(leading))).max())
    sent = spark.sparkContext.broadcast((n, sums, axes))

    @F.pandas_udf("struct<deviation:long,whitened:array<double>>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        n, sums, axes = sent.value
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(vectors)
        away = n * x - sums
        fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
        deviation = pd.Series((away * away).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list((x - sums / max(n, 1)) @ axes)})

    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    each = good.select("vec_id", project.asNondeterministic()("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
