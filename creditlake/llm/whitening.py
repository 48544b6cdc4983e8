"""Whiten embedding vectors with the leading principal components of a corpus.

The components are eigenvectors of the covariance of the distinct vectors.  The
covariance matrix is never formed: a Jacobi-Davidson iteration needs only its
product with a few vectors, and each product is one pass of Spark over the
vectors, which centres them before it multiplies.  The driver holds the search
space, a few vectors of one embedding's length, and nothing per row.

Entries are first rounded down to whole multiples of ``1 / SCALE``, so that equal
vectors are equal exactly, and counts, sums and deviations are exact too.
Adding a constant to all entries would change no result.

Rows are left out if their vector is missing, is empty or has an entry that is
missing or not a finite number.  Repeated vectors count once in the covariance,
and each of their rows is whitened.  Vectors of different lengths are an error.
Directions in which the vectors do not vary are no components, so a table
with fewer than two distinct vectors gives no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import small_batches, stored

COMPONENTS = 16
SCALE = 64
# Residuals below this share of the largest eigenvalue are rounding errors of the products.
PRECISION = 2e-14
# Most steps of one correction equation, and how far they reduce its residual.
INNER_STEPS, INNER_REDUCTION = 6, 0.1
# The search space grows to this many vectors per component before it is cut back.
SPACE = 6

WHITENED = ("id {id}, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass
class Components:
    """Unit eigenvectors as the columns of ``vectors``, by falling ``values``, and what they were fitted on."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    variance: float  # of all dimensions together
    identity_error: float


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, x): each usable vector in whole steps of ``1 / scale``."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = rows.filter(finite & (F.size(vector) > 0))
    return usable.select(F.col(f"`{id_col}`").alias("id"), F.transform(vector, lambda c: F.floor(c * scale)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.unique(np.diff(column.offsets.to_numpy()))
    if len(lengths) != 1:
        raise ValueError(f"the vectors have different lengths: {lengths.tolist()}")
    return flat.reshape(-1, lengths[0])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            small = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(x.max()))
            kind = small if small.kind in "iu" else x.dtype
            yield pa.RecordBatch.from_pydict({
                "n": pa.array([len(x)], pa.int64()), "size": pa.array([x.shape[1]], pa.int64()),
                "kind": [kind.str], "x": [x.astype(kind).tobytes()],
            })


def distinct_blocks(vectors: DataFrame) -> DataFrame:
    """The distinct vectors as a table of matrices with ``n`` rows and ``size`` columns, in the narrowest number type."""
    distinct = vectors.select("x").distinct()
    return stored(distinct.mapInArrow(_packed, "n long, size long, kind string, x binary"), "vectors")


def _pass_over(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """``part`` of the vectors, summed over all blocks: first within each task, then over the tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = 0
        for batch in batches:
            for number, x in zip(batch.column(0), batch.column(1)):
                whole = np.frombuffer(x.as_buffer(), number.as_py()).reshape(-1, size)
                found = found + part(whole.astype(np.int64))
        if np.ndim(found):
            yield pa.RecordBatch.from_pydict({"part": [found.ravel()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": [sum(_matrix(b.column(0)).sum(axis=0) for b in batches if b.num_rows)]})

    schema = f"part array<{kind}>"
    total = blocks.select("kind", "x").mapInArrow(partial, schema).repartition(1).mapInArrow(add, schema)
    return np.array(total.collect()[0].part)


def _orthonormal(new: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``spaces``."""
    new = _divide(new, np.linalg.norm(new, axis=0))
    for _ in range(2):
        for space in spaces:
            new = new - space @ (space.T @ new)
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 1e-10] / norms[norms > 1e-10]
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b > 1e-300)


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced by the same passes (MINRES)."""
    size = start = np.linalg.norm(right, axis=0)
    v, v_old = _divide(right, size), np.zeros_like(right)
    found, w, w_old = (np.zeros_like(right) for _ in range(3))
    left, link = size, np.zeros_like(size)
    cos = cos_old = np.ones_like(size)
    sin = sin_old = np.zeros_like(size)
    for _ in range(INNER_STEPS):
        new = apply(v)
        along = np.sum(v * new, axis=0)
        new = new - along * v - link * v_old
        size = np.linalg.norm(new, axis=0)
        corner = cos * along - cos_old * sin * link
        turned = np.hypot(corner, size)
        w, w_old = _divide(v - (sin_old * link) * w_old - (sin * along + cos_old * cos * link) * w, turned), w
        cos_old, sin_old = cos, sin
        cos, sin = _divide(corner, turned), _divide(size, turned)
        found = found + cos * left * w
        left = -sin * left
        v, v_old, link = _divide(new, size), v, size
        if np.all(np.abs(left) <= INNER_REDUCTION * start):
            break
    return found


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, and their unit eigenvectors (Jacobi-Davidson).

    ``product`` multiplies the matrix with the columns that it is given.  Pairs
    are locked, largest first, once their residual is down to rounding errors.
    After the last one, random directions join the search: it ends if they
    lead to no larger eigenvalue.
    """
    random = np.random.default_rng(0)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthonormal(random.standard_normal((size, min(size, 2 * k))))
    image = product(space)
    confirmed = False
    while True:
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residual = image - space * ritz
        residual -= locked @ (locked.T @ residual)
        scale = max(ritz.max(initial=0.0), values.max(initial=0.0))
        complete = locked.shape[1] + space.shape[1] >= size
        # The products' own rounding errors show in how far the projected matrix is from symmetric.
        noise = np.abs(inner - inner.T).max(initial=0.0)
        good = np.linalg.norm(residual, axis=0) <= max(PRECISION * scale, 10 * noise)
        done = len(ritz) if complete else int(np.argmin(np.append(good, False)))
        done = min(done, k - len(values)) if len(values) < k else 0
        if done:
            locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
            space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if len(values) == k:
            larger = len(ritz) and ritz[0] > values.min() + PRECISION * scale
            if complete or (confirmed and not larger):
                order = np.argsort(-values, kind="stable")
                return values[order], locked[:, order]
            if larger:  # It was missed: give up the smallest pair and search on.
                last = int(np.argmin(values))
                space, image = np.hstack([locked[:, [last]], space]), np.hstack([locked[:, [last]] * values[last], image])
                locked, values, confirmed = np.delete(locked, last, 1), np.delete(values, last), False
                continue
            confirmed = True
            new = random.standard_normal((size, k))
        else:
            wanted = min(k - len(values), space.shape[1])
            fixed, shifts = space[:, :wanted], ritz[:wanted]

            def project(t: np.ndarray) -> np.ndarray:
                t = t - locked @ (locked.T @ t)
                return t - fixed * np.sum(fixed * t, axis=0)

            new = _minres(lambda t: project(product(t) - shifts * t), project(-residual[:, :wanted]))
        if space.shape[1] + new.shape[1] > SPACE * k:
            space, image = space[:, : 2 * k], image[:, : 2 * k]
        new = _orthonormal(new, locked, space)
        if not new.shape[1]:
            new = _orthonormal(random.standard_normal((size, k)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def fit_components(vectors: DataFrame, k: int = COMPONENTS) -> Components | None:
    """The ``k`` leading components of the distinct vectors, fewer if they vary in fewer directions."""
    blocks = distinct_blocks(vectors)
    n, size, shortest = blocks.agg(F.sum("n"), F.max("size"), F.min("size")).first()
    if not n:
        return None
    if size != shortest:
        raise ValueError(f"the vectors have different lengths: {shortest} to {size}")
    sums = _pass_over(blocks, size, lambda x: x.sum(axis=0), "long")

    def over_blocks(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _pass_over(blocks, size, lambda x: part((n * x - sums) / n)) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return over_blocks(lambda centred: centred.T @ (centred @ columns)).reshape(size, -1)

    variance = float(over_blocks(lambda centred: np.square(centred).sum(axis=0)).sum())
    values, directions = leading_eigenvectors(product, size, min(k, size, max(n - 1, 1)))
    varies = values > 1e-12 * variance
    values, directions = values[varies], directions[:, varies]
    if not len(values):
        return None
    weights = directions / np.sqrt(values)

    def spread(centred: np.ndarray) -> np.ndarray:
        white = centred @ weights
        return white.T @ white

    identity_error = np.abs(over_blocks(spread).reshape(len(values), -1) - np.eye(len(values))).max()
    return Components(n, sums, directions, values, variance, float(identity_error))


def whiten(rows: DataFrame, id_col: str, vector_col: str, k: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per usable row and component.

    ``deviation`` is the squared distance from the mean in steps, times n squared:
    exact, or null where a long cannot hold it.  ``explained`` is the component's
    share of all variance, and ``identity_error`` how far the covariance of all
    whitened vectors is from the identity matrix.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    schema = WHITENED.format(id=vectors.schema["id"].dataType.simpleString())
    fitted = fit_components(vectors, k)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, count = fitted.n, fitted.sums, len(fitted.values)
    weights = fitted.vectors / np.sqrt(fitted.values)
    explained = fitted.values / fitted.variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * _matrix(batch.column(1)) - sums
            # Whole numbers wrap around, so the sum is right wherever it fits; the estimate tells where.
            exact, estimate = np.square(away).sum(axis=1), np.square(away.astype(float)).sum(axis=1)
            each = len(away)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(np.repeat(np.arange(each), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), each)),
                "n": pa.array(np.full(each * count, n)),
                "deviation": pa.array(np.repeat(exact, count), mask=np.repeat(estimate >= 2.0**63, count)),
                "whitened": pa.array(((away / n) @ weights).ravel()),
                "explained": pa.array(np.tile(explained, each)),
                "identity_error": pa.array(np.full(each * count, fitted.identity_error)),
            })

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the leading components of the table."""
    small_batches(spark)
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
