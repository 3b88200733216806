"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The first pass computes the mean and the second the covariance. Vectors are centred before they are
multiplied, to avoid catastrophic cancellation when they share a large offset. Each task emits one
partial matrix regardless of its input size, and only the merged sum is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc

from tieout.llm.arrays import sizes_to_offsets, to_list_array
from tieout.llm.documents import limit_arrow_batch_size, select_case_sensitive
from tieout.llm.eigen import EPSILON, leading_eigenpairs

# Caps the covariance matrix (per task and on the driver) and the broadcast projection at 128 MiB.
MAX_DIMENSION = 4096
# Sums of products of larger entries could overflow.
MAX_MAGNITUDE = 1e100
PARTIAL_SCHEMA = "key int, sums array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on `n` vectors. `components` has one unit column per variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def project(self, spark: SparkSession, vector: Column | str) -> Column:
        """Return the whitened coordinates of a vector, or null if the vector is invalid."""
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_params = spark.sparkContext.broadcast((self.mean, scaled_components))

        @arrow_udf("array<double>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            is_valid, matrix = _extract_valid_vectors(vectors, len(mean))
            offsets = pa.array(
                sizes_to_offsets(is_valid * projection.shape[1]), pa.int32()
            )
            values = ((matrix - mean) @ projection).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

        return whiten_vectors(vector)


def fit_whitening(
    vectors: DataFrame, n_components: int = 8, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading components of the population covariance (divisor n) of all valid vectors.

    A vector is invalid if it is null or empty, contains a null, a NaN or a magnitude of 1e100 or
    more, or differs from the most common length among otherwise valid vectors (ties go to the
    longer length). Duplicate rows are counted each time they occur.

    Zero-variance directions cannot be whitened and are dropped, so the model may have fewer than
    `n_components`: none for an empty table or a single vector. For repeated eigenvalues, the
    components are an arbitrary orthonormal basis of the eigenspace.
    """
    vectors = select_case_sensitive(vectors, column).toDF("vector")
    n, mean = _count_and_mean(vectors)
    covariance = _compute_covariance(vectors, mean)
    variances, components = leading_eigenpairs(covariance, n_components)
    total_variance = float(np.trace(covariance))
    # Variances below this threshold are rounding error, from the eigenvalues or the input entries.
    noise_floor = len(mean) * EPSILON * total_variance + EPSILON**2 * float(mean @ mean)
    is_significant = (
        variances > noise_floor
        if total_variance > 0
        else np.zeros(len(variances), bool)
    )
    return WhiteningModel(
        n,
        mean,
        components[:, is_significant],
        variances[is_significant],
        total_variance,
    )


def whiten_embeddings(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return each row's `vec_id`, vector and `whitened` coordinates (null for invalid vectors).

    Duplicate rows and rows without an ID are retained. Other columns are ignored.
    """
    df = limit_arrow_batch_size(select_case_sensitive(vectors, "vec_id", column))
    return df.select("*", model.project(df.sparkSession, df[1]).alias("whitened"))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity."""
    dim = len(model.variances)
    covariance = _compute_covariance(
        whitened.select(col("whitened").alias("vector")), np.zeros(dim)
    )
    return float(np.abs(covariance - np.eye(dim)).max(initial=0))


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_length = defaultdict(float)
        for batch in batches:
            for length in (
                batch["vector"].value_lengths().drop_null().unique().to_pylist()
            ):
                _, matrix = _extract_valid_vectors(batch["vector"], length)
                sums_by_length[length] += np.append(
                    len(matrix), matrix[:, :MAX_DIMENSION].sum(axis=0)
                )
        for length, sums in sums_by_length.items():
            yield _build_partial_sums_batch([length], sums[None])

    totals = _merge_partial_sums(
        limit_arrow_batch_size(vectors).mapInArrow(sum_partition, PARTIAL_SCHEMA)
    )
    count = col("sums")[0]
    most_common = totals.filter(count > 0).orderBy(count.desc(), desc("key")).first()
    if most_common is None:
        return 0, np.zeros(0)
    if most_common.key > MAX_DIMENSION:
        raise ValueError(
            f"Vectors of {most_common.key} entries exceed the limit of {MAX_DIMENSION}"
        )
    n, *sums = most_common.sums
    return int(n), np.array(sums) / n


def _compute_covariance(vectors: DataFrame, approx_mean: np.ndarray) -> np.ndarray:
    """Compute the covariance, using a column of ones to correct for any error in `approx_mean`."""
    dim = len(approx_mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            _, matrix = _extract_valid_vectors(batch["vector"], dim)
            centred = np.column_stack([matrix - approx_mean, np.ones(len(matrix))])
            products += centred.T @ centred
        if products[-1, -1]:
            yield _build_partial_sums_batch(range(dim + 1), products)

    if not dim:
        return np.zeros((0, 0))
    totals = _merge_partial_sums(
        limit_arrow_batch_size(vectors).mapInArrow(sum_outer_products, PARTIAL_SCHEMA)
    ).toArrow()
    if not totals.num_rows:
        return np.zeros((dim, dim))
    products = totals.sort_by("key")["sums"].combine_chunks().flatten().to_numpy()
    moments = products.reshape(dim + 1, dim + 1) / products[-1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _extract_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of this length, and a matrix with one row for each."""
    is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == length) & (
        length > 0
    )
    entries = vectors.filter(is_valid).flatten().cast(pa.float64(), safe=False)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(is_valid.sum(), length)
    is_in_range = (np.abs(matrix) < MAX_MAGNITUDE).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_in_range
    return is_valid, matrix[is_in_range]


def _build_partial_sums_batch(
    keys: range | list[int], sums: np.ndarray
) -> pa.RecordBatch:
    sums_array = to_list_array(sums.ravel(), sums.shape[1] * np.arange(len(sums) + 1))
    return pa.record_batch({"key": pa.array(keys, pa.int32()), "sums": sums_array})


def _merge_partial_sums(partials: DataFrame) -> DataFrame:
    """Add up the `sums` arrays element-wise per key, one batch at a time."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                batch["sums"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, -1)
                .sum(axis=0)
            )
        yield _build_partial_sums_batch([batch["key"][0].as_py()], total[None])

    return partials.groupBy("key").applyInArrow(sum_group, PARTIAL_SCHEMA)
