"""PCA whitening: center vectors, project them onto principal axes and scale to unit variance.

Each task computes a partial sum of the covariance, so the vectors are never shuffled. The driver
collects a single matrix that is quadratic in the vector dimension, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    floor,
    lit,
    posexplode,
    raise_error,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from playlog.llm.batches import sliced_udf, iter_slices
from playlog.llm.documents import read_table
from playlog.llm.eigen import compute_eigenpairs
from playlog.llm.vectors import as_lists, as_matrix, is_finite
from playlog.workspace import stage

COMPONENTS = 32

# Components below this fraction of the total variance are indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors.

    The mean is ``origin + drift``, stored in two parts to preserve precision with large offsets.
    """

    count: int
    origin: np.ndarray
    drift: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal ``axes``, as unit column vectors, and their ``variances``."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.moments.covariance.trace()

    def apply(self, vectors: pa.Array) -> pa.ListArray:
        dim = len(self.axes)
        centered = (
            as_matrix(vectors, dim)[:, :dim] - self.moments.origin - self.moments.drift
        )
        return as_lists(centered @ (self.axes / np.sqrt(self.variances)))


def _sum_over_batches(
    vectors: DataFrame, dim: int, batch_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices ``batch_func`` returns for all batches, merging partial sums row by row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch["vector"])
        )
        total = sum(batch_func(as_matrix(batch_slice, dim)) for batch_slice in slices)
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": as_lists(total)}
            )

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            as_matrix(batch["sums"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "sums": as_lists(total)})

    schema = "row long, sums array<double>"
    totals = (
        vectors.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    return as_matrix(totals.toArrow().sort_by("row")["sums"])


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of the finite vectors in ``column``, centering before multiplying.

    Shorter vectors are zero-padded, and duplicate rows are counted each time.
    """
    vectors = df.filter(is_finite(column)).select(col(column).alias("vector"))
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    if not dim:
        return Moments(count, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    origin = (
        _sum_over_batches(vectors, dim, lambda batch: batch.sum(axis=0, keepdims=True))[
            0
        ]
        / count
    )

    def compute_centered_sums(batch: np.ndarray) -> np.ndarray:
        centered = batch - origin
        return np.vstack([centered.sum(axis=0), centered.T @ centered])

    means = _sum_over_batches(vectors, dim, compute_centered_sums) / count
    return Moments(count, origin, means[0], means[1:] - np.outer(means[0], means[0]))


def fit_whitening(
    df: DataFrame, column: str, num_components: int = COMPONENTS
) -> WhiteningModel:
    """Fit the top ``num_components`` axes of the finite vectors, in descending order of variance.

    Zero-variance axes cannot be scaled and are dropped, so identical vectors or an empty table
    yield no axes. Axes with equal variance form an arbitrary orthonormal basis. Signs are
    normalized so that each axis's largest-magnitude entry is positive.
    """
    moments = compute_moments(df, column)
    variances, axes = compute_eigenpairs(moments.covariance)
    noise_floor = np.sum((np.finfo(np.float64).eps * moments.origin) ** 2)
    selected = np.flatnonzero(
        variances > max(_MIN_VARIANCE_RATIO * variances.sum(), noise_floor)
    )[:num_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
    return WhiteningModel(moments, axes[:, selected] * signs, variances[selected])


def whiten(df: DataFrame, column: str, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` array with one value per axis, or null for a null or non-finite vector.

    Dimensions beyond the model's input dimension are ignored. No shuffle is required.
    """
    whiten_udf = sliced_udf(lambda: model.apply, "array<double>")
    is_valid = is_finite(column)
    vector = when(is_valid, col(column).cast("array<double>")).otherwise(array())
    return df.withColumn("whitened", when(is_valid, whiten_udf(vector)))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the column's covariance and the identity."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def quantise_with_offset(embeddings: DataFrame, scale: int, offset: int) -> DataFrame:
    """Quantize each finite ``embedding`` to an integer ``vector`` of floor(scale * x) + offset.

    Shorter embeddings are zero-padded first. A value that overflows 64 bits raises an error.
    """
    finite_df = embeddings.filter(is_finite("embedding"))
    dim = finite_df.agg(F.max(size("embedding"))).first()[0] or 0
    padding = array_repeat(lit(0.0), dim - size("embedding"))

    def quantize(x: Column) -> Column:
        overflow_error = raise_error(concat(lit("too large for a 64-bit grid: "), x))
        in_range = F.abs(x * scale) < 2.0**63 - 2 * abs(offset)
        return when(in_range, floor(x * scale) + offset).otherwise(overflow_error)

    padded = concat(col("embedding").cast("array<double>"), padding)
    return finite_df.select("vec_id", transform(padded, quantize).alias("vector"))


def _sum_squared_deviations(vectors: DataFrame, count: int) -> Column:
    """Return each vector's exact sum of (count * x - sum(x)) squared, or null on 64-bit overflow."""
    totals = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(38,0)")))
    )
    mean_parts = [divmod(int(total), count) for _, total in sorted(totals.collect())]
    quotients, remainders = (
        lit([part[n] for part in mean_parts]).cast("array<long>") for n in (0, 1)
    )
    scaled = zip_with(
        "vector",
        quotients,
        lambda x, quotient: try_multiply(try_subtract(x, quotient), lit(count)),
    )
    return aggregate(
        zip_with(scaled, remainders, try_subtract),
        lit(0).cast("long"),
        lambda acc, deviation: try_add(acc, try_multiply(deviation, deviation)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings (step 1/64, offset one million) and whiten them on the top 32 axes."""
    vectors = stage(
        quantise_with_offset(read_table(spark, data_dir, "embeddings"), 64, 1_000_000),
        "vectors",
    )
    model = fit_whitening(vectors, "vector")
    count = model.moments.count
    whitened = whiten(
        vectors.withColumn("deviation", _sum_squared_deviations(vectors, count)),
        "vector",
        model,
    )
    whitened = stage(whitened.drop("vector"), "whitened")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )
