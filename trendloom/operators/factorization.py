"""Low-rank factorisation of a sparse matrix of any size, using joins and aggregations over row blocks."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.vectors import vector_sum
from trendloom.operators.joins import lookup
from trendloom.operators.sparse_blocks import pack, round_trip, row_products
from trendloom.settings import get_skew_threshold_rows
from trendloom.sources.scratch import Staged, materialize, stage

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_NEGLIGIBLE_VARIANCE = 1e-13

# Block size bounds, in multiples of the skew threshold. A packed entry takes only 16 bytes, so a task
# can hold many more entries than ordinary rows.
_MIN_BLOCK_SLICES, _MAX_BLOCK_SLICES = 4, 16

_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate format (`row`, `column`, `weight`) with a target rank of `dimensions`.

    Rows are packed once into blocks of bounded size. Each column vector is shuffled once per block rather
    than once per entry, and row vectors are computed and consumed in the same task. The few rows that are
    too long for a block are multiplied using joins. Set `short_rows` to skip long-row detection when all
    rows are known to be short, as in a title-word matrix.
    """

    entries: DataFrame
    dimensions: int
    short_rows: bool = False

    def column_basis(self, passes: int = 3) -> DataFrame:
        """Return an orthonormal basis approximating the top right singular vectors, as a `vector` per `column`.

        Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011), which repeatedly multiplies
        random vectors by the matrix and its transpose. Only one `dimensions` x `dimensions` matrix is
        collected to the driver. Weights should be normalised so that no singular value dominates.
        """
        signs = ", ".join(
            f"if(getbit(_bits_{i // 64}, {i % 64}) = 0, 1d, -1d)"
            for i in range(self.dimensions)
        )
        bits = {
            f"_bits_{i}": F.xxhash64("row", F.lit(i))
            for i in range(self.dimensions // 64 + 1)
        }
        column_vectors = self._summed(
            self.entries.withColumns(bits).withColumn(
                "vector", F.expr(f"array({signs})")
            ),
            "column",
        )
        for _ in range(passes):
            column_vectors = self._round_trip(column_vectors)
        return _orthonormalise(materialize(column_vectors), self.dimensions)

    def project_rows(self, column_vectors: DataFrame | Staged) -> DataFrame:
        """Return a `vector` per `row`, computed as the weighted sum of its column vectors."""
        if self._long_rows is None:
            return self._per_block(column_vectors, row_products, "row")
        column_vectors = (
            column_vectors
            if isinstance(column_vectors, Staged)
            else stage(column_vectors)
        )
        return self._per_block(column_vectors, row_products, "row").unionByName(
            self._project_long_rows(column_vectors)
        )

    def _round_trip(self, column_vectors: DataFrame) -> DataFrame:
        """Multiply the column vectors by the matrix and then by its transpose."""
        vectors = column_vectors if self._long_rows is None else stage(column_vectors)
        partials = self._per_block(vectors, round_trip, "column").withColumn(
            "weight", F.lit(1.0)
        )
        if self._long_rows is not None:
            partials = partials.unionByName(
                lookup(
                    self._long_entries, self._project_long_rows(vectors), ["row"]
                ).drop("row")
            )
        return self._summed(partials, "column")

    def _project_long_rows(self, column_vectors: Staged) -> DataFrame:
        # A column occurs at most once per long row, so the join key is not skewed.
        return self._summed(
            self._long_entries.join(column_vectors.frame, "column"), "row"
        )

    @cached_property
    def _long_rows(self) -> Staged | None:
        """Rows whose entry count, estimated by sampling, exceeds the skew threshold; None if there are none."""
        if self.short_rows:
            return None
        skew_threshold = get_skew_threshold_rows(self.entries.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SLICE / skew_threshold)
        sample_counts = self.entries.sample(fraction, seed=0).groupBy("row").count()
        long_rows = stage(
            sample_counts.filter(F.col("count") > fraction * skew_threshold).select(
                "row"
            )
        )
        return long_rows if long_rows.rows else None

    @cached_property
    def _long_entries(self) -> DataFrame:
        entries = self.entries.select("row", "column", "weight")
        return materialize(lookup(entries, self._long_rows, ["row"], "left_semi"))

    @cached_property
    def _blocks(self) -> Staged:
        spark = self.entries.sparkSession
        num_entries = self.entries.count()
        num_slices = num_entries / get_skew_threshold_rows(spark)
        parallelism = min(
            num_slices / _MIN_BLOCK_SLICES, spark.sparkContext.defaultParallelism
        )
        num_blocks = math.ceil(max(1, parallelism, num_slices / _MAX_BLOCK_SLICES))
        block_id = F.pmod(F.hash("row"), F.lit(num_blocks)).alias("block")
        non_null_entries = self.entries.filter(
            F.isnotnull("row") & F.isnotnull("column") & F.isnotnull("weight")
        )
        short_entries = (
            non_null_entries
            if self._long_rows is None
            else lookup(non_null_entries, self._long_rows, ["row"], "left_anti")
        )
        block_entries = short_entries.select(
            block_id, "row", "column", F.col("weight").cast("double")
        )
        key_fields = f"rows array<{self._type_of('row')}>, columns array<{self._type_of('column')}>"
        schema = f"block int, {key_fields}, row_at array<int>, column_at array<int>, weights array<double>"
        return stage(
            block_entries.repartitionById(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(pack, schema)
        )

    def _per_block(
        self,
        column_vectors: DataFrame | Staged,
        multiply_fn: Callable[[pa.Table, pa.Table], pa.Table],
        key: str,
    ) -> DataFrame:
        """Cogroup each block with its column vectors and apply `multiply_fn` to produce a `vector` per `key`."""
        blocks = self._blocks.frame
        num_partitions = max(1, self._blocks.rows)
        vectors = (
            column_vectors.frame
            if isinstance(column_vectors, Staged)
            else column_vectors
        )
        # Both sides derive from the same DataFrame, so `cogroup` needs a new alias to disambiguate their keys.
        block_columns = blocks.select(
            F.col("block").alias("block"),
            F.posexplode("columns").alias("position", "column"),
        )
        block_vectors = block_columns.join(vectors.hint("merge"), "column").select(
            "block", "position", "vector"
        )
        packed = blocks.select("block", f"{key}s", "row_at", "column_at", "weights")
        left, right = (
            df.repartitionById(num_partitions, "block").groupBy("block")
            for df in (packed, block_vectors)
        )
        return left.cogroup(right).applyInArrow(
            multiply_fn, f"`{key}` {self._type_of(key)}, vector array<double>"
        )

    def _type_of(self, key: str) -> str:
        return self.entries.schema[key].dataType.simpleString()

    def _summed(self, entries: DataFrame, key: str) -> DataFrame:
        return entries.groupBy(key).agg(
            vector_sum("vector", self.dimensions, weight="weight").alias("vector")
        )


def normalise_weights(entries: DataFrame, smoothing: float) -> DataFrame:
    """Divide each weight by sqrt(row total * column total) so that heavy rows and frequent columns don't dominate.

    `smoothing` is added to the column totals. Without it, a few rare columns that co-occur only with each
    other would produce the largest singular values.
    """
    with_totals = entries
    for key in ("row", "column"):
        with_totals = lookup(
            with_totals,
            entries.groupBy(key).agg(F.sum("weight").alias(f"_{key}_total")),
            [key],
        )
    weight = F.col("weight") / F.sqrt(
        F.col("_row_total") * (F.col("_column_total") + smoothing)
    )
    return materialize(with_totals.select("row", "column", weight.alias("weight")))


def _orthonormalise(vectors: DataFrame, dimensions: int) -> DataFrame:
    by_axis = vectors.select(
        "vector", F.posexplode("vector").alias("axis", "value")
    ).groupBy("axis")
    gram = np.zeros((dimensions, dimensions))
    for axis, sums in by_axis.agg(
        vector_sum("vector", dimensions, weight="value")
    ).collect():
        gram[axis] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > _NEGLIGIBLE_VARIANCE * eigenvalues.max()
    whitening = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
    return vectors.withColumn("vector", _matmul(F.col("vector"), whitening[:, ::-1]))


def _matmul(vector: Column, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(0, product.size + 1, len(matrix), dtype=np.int32), product.ravel()
        )

    return multiply(vector)
