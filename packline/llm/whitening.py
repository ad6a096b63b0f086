"""Whitening of embedding vectors: uncorrelated components of unit variance.

Blocks of centred rows are reduced to triangular factors by QR, factors of many tasks to one,
and that small factor's singular values and vectors give the whitening directions.  The
vectors are whole numbers (fixed-point embeddings), so that their mean is exact and
nothing is lost where entries are large and their spread is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.qd_values import leading_directions
from packline.session import materialize, new_output_dir


@dataclass(frozen=True)
class Whitening:
    """components: most components returned; block: rows reduced at once; factors: most
    triangular factors (of all columns squared) that one task or the driver joins."""

    components: int = 16
    block: int = 4096
    factors: int = 16


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    bad = F.exists(column, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(F.col(column).isNotNull()).where(~bad)


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _entry_sums(partial: DataFrame) -> list:
    """Entry by entry sums of all arrays; empty without rows."""
    sums = partial.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total"))
    return [r["total"] for r in sorted(sums.collect(), key=lambda r: r["pos"])]


def _stack(factor: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")


def _whole_and_rest(n: int, totals: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean split into a whole number and what is left of n, both exact."""
    split = [divmod(t, n) for t in totals]
    return np.array([s[0] for s in split], np.int64), np.array([s[1] for s in split], np.int64)


def triangular_factor(fit: DataFrame, n: int, totals: list[int], settings: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows of fit, reduced block by block and task by task."""
    width = len(totals)
    whole, rest = _whole_and_rest(n, totals)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in batches:
            x = _matrix(batch, width)
            for start in range(0, len(x), settings.block):
                factor = _stack(factor, (x[start:start + settings.block] - whole) - rest / n)
        if factor is not None:
            yield pa.RecordBatch.from_pydict({"part": [factor.ravel()]})

    def join_factors(group: pd.DataFrame) -> pd.DataFrame:
        factor = None
        for part in group["part"]:
            factor = _stack(factor, np.reshape(part, (-1, width)))
        return pd.DataFrame({"part": [factor.ravel()]})

    parts = fit.mapInArrow(reduce_rows, "part array<double>")
    while True:
        parts = materialize(parts.withColumn("place", F.spark_partition_id()))
        if parts.count() <= settings.factors:
            break
        group = F.floor(F.col("place") / settings.factors)
        parts = parts.select("part", group.alias("place")).groupBy("place").applyInPandas(join_factors, "part array<double>")
    factor = np.zeros((width, width))
    for row in parts.orderBy("place").collect():
        reduced = _stack(factor, np.reshape(row["part"], (-1, width)))
        factor = np.zeros((width, width))
        factor[:len(reduced)] = reduced
    return factor


def whiten(rows: DataFrame, settings: Whitening = Whitening()) -> DataFrame:
    """Whitened components of every row (vec_id, vector array<long>), one row per component.

    The mean and the covariance are those of the different vectors, however often each is
    repeated.  Columns: vec_id, component (from 1, by falling variance), n (different
    vectors), deviation (squared distance from the mean times n squared, exact; null where it
    exceeds 64 bits), whitened, explained (share of the whole variance) and identity_error
    (how far the covariance of whitened is from the identity).  Components without variance
    are left out, so equal vectors alone give no rows.  Vectors that are null, hold a null or
    have another length than most (the longer of equally frequent ones) are left out too.
    """
    rows = rows.select("vec_id", "vector").where("vector is not null and not exists(vector, v -> v is null)")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    rows = rows.where(F.size("vector") == width)
    path = new_output_dir(rows.sparkSession, "different-vectors")
    rows.select("vector").distinct().write.parquet(path)
    fit = rows.sparkSession.read.schema("vector array<long>").parquet(path)

    def count_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"part": [np.r_[batch.num_rows, _matrix(batch, width).sum(axis=0)]]})

    n, *totals = _entry_sums(fit.mapInArrow(count_and_sum, "part array<long>")) if width else [0]
    values, directions = np.empty(0), np.empty((width, 0))
    if n:
        factor = triangular_factor(fit, n, totals, settings)
        values, directions = leading_directions(factor, settings.components)
        explained = values / (factor**2).sum() if len(values) else values
    count = len(values)
    if not count:
        return rows.where("false").select(
            "vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
                ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                ("explained", "double"), ("identity_error", "double"))])
    whole, rest = _whole_and_rest(n, totals)
    scaled = directions / np.sqrt(values / n)

    def components(x: np.ndarray) -> np.ndarray:
        return ((x - whole) - rest / n) @ scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = components(_matrix(batch, width))
            yield pa.RecordBatch.from_pydict({"part": [(y.T @ y).ravel()]})

    covariance = np.reshape(_entry_sums(fit.mapInArrow(products, "part array<double>")), (count, count)) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(_deviations(x, n, whole, rest), pa.int64()),
                 pa.array(list(components(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "parts"])

    key = rows.schema["vec_id"].dataType.simpleString()
    out = rows.mapInArrow(project, f"vec_id {key}, deviation long, parts array<double>")
    shares = F.array(*[F.lit(float(s)) for s in explained])
    return out.select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def _deviations(x: np.ndarray, n: int, whole: np.ndarray, rest: np.ndarray) -> list[int | None]:
    """Per row the sum of (n * x - totals) squared, in whole numbers of any size where needed."""
    far = int(np.abs(x - whole).max(initial=0)) + 1
    exact = np.int64 if x.shape[1] * (n * far) ** 2 < 2**63 else object
    apart = (x - whole).astype(exact) * n - rest.astype(exact)
    return [int(s) if s < 2**63 else None for s in (apart * apart).sum(axis=1)]
