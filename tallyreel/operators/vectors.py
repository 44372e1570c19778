"""Dense linear algebra on tall-and-skinny matrices, with a short ``array<double>`` per row."""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType, DoubleType

BatchFunction = Callable[[np.ndarray], np.ndarray]


def vector_of(expressions: Iterable[str]) -> Column:
    """Build an array named ``vector`` from SQL expressions; far cheaper than a Column for each."""
    return expr(f"array({', '.join(expressions)})").alias("vector")


def uniform_noise_sql(key: str, seed: int) -> str:
    """Return SQL for uniform noise in [-1, 1] that depends only on ``key`` and ``seed``."""
    return f"xxhash64({key}, {seed}) / {2.0**63}D"


def map_vectors(vector: Column | str, batch_fn: BatchFunction) -> Column:
    """Apply ``batch_fn`` to batches of vectors, which it takes and returns as matrix rows."""

    def apply(vectors: pa.Array) -> pa.Array:
        return to_vectors(batch_fn(to_matrix(vectors)))

    return arrow_udf(apply, ArrayType(DoubleType()))(vector)


def sum_over_batches(
    df: DataFrame, vector: Column | str, batch_fn: BatchFunction
) -> np.ndarray:
    """Sum the fixed-size output of ``batch_fn`` over all vector batches and return it flattened.

    The sum runs in Spark, so the collected data does not grow with the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(to_matrix(batch["vector"])) for batch in batches if batch.num_rows
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    sums = (
        df.withColumn("vector", col(vector) if isinstance(vector, str) else vector)
        .select("vector")
        .mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return sums.sort_by("cell")["value"].to_numpy()


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a NumPy matrix, one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array of row vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_array(array: np.ndarray) -> bytes:
    """Serialize an array to a losslessly compressed BINARY value, far smaller than a row per number.

    High-cardinality values still share leading bytes and trailing zeros, so the data is also
    compressed with byte shuffling (one plane per byte position) and the smaller result is returned.
    """
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    data = np.frombuffer(buffer.getbuffer(), np.uint8)
    return min(
        (_compress(data, n_planes) for n_planes in sorted({1, array.itemsize})), key=len
    )


def unpack_array(packed: bytes) -> np.ndarray:
    """Deserialize an array written by ``pack_array``."""
    stream = pa.BufferReader(packed)
    planes = np.empty((int.from_bytes(stream.read(8)), stream.read(1)[0]), np.uint8)
    for plane in planes.T:
        compressed = stream.read_buffer(int.from_bytes(stream.read(4)))
        plane[:] = np.frombuffer(
            pa.decompress(compressed, len(plane), "zstd"), np.uint8
        )
    return np.load(pa.BufferReader(pa.py_buffer(planes)))


def _compress(data: np.ndarray, n_planes: int) -> bytes:
    planes = data.reshape(-1, n_planes)
    parts = [len(planes).to_bytes(8), n_planes.to_bytes(1)]
    for plane in planes.T:
        compressed = pa.compress(np.ascontiguousarray(plane), "zstd", asbytes=True)
        parts += [len(compressed).to_bytes(4), compressed]
    return b"".join(parts)
