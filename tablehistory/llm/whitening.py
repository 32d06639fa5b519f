"""Whiten embeddings: project them on the main directions of their spread, each scaled to variance one.

Each task keeps the mean and the eigenvectors of the vectors it reads up to date, one vector at a time;
these spectra are merged in a tree.  As that basis is already close, one more pass over the data projects
the covariance on it and solves the small problem that remains (Rayleigh-Ritz), which gives the components
to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.llm.block_pairs import matrix
from tablehistory.llm.eigen_update import Spectrum, empty_spectrum, merged, with_vector
from tablehistory.llm.hard_negatives import USABLE
from tablehistory.llm.texts import column, written

#: Spectra merged by one task.
MERGED = 16
SPECTRUM = "part long, n long, sums array<long>, `values` array<double>, basis array<double>"


def spectrum_table(part: int, s: Spectrum) -> pa.Table:
    arrays = [pa.array([part], pa.int64()), pa.array([s.n], pa.int64()), *(pa.array([x.ravel()]) for x in s[1:])]
    return pa.table(arrays, ["part", *Spectrum._fields])


def spectra_in(rows: pa.Table | pa.RecordBatch) -> list[Spectrum]:
    read = [[np.array(x) for x in rows[name].to_pylist()] for name in Spectrum._fields[1:]]
    return [Spectrum(n, sums, values, basis.reshape(len(values), -1)) for n, sums, values, basis in zip(rows["n"].to_pylist(), *read)]


def spectrum_of(fit: DataFrame, width: int) -> Spectrum:
    """Mean and eigenvectors of all vectors of a table with the integer column ``x``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = empty_spectrum(width)
        for batch in batches:
            found = reduce(with_vector, matrix(batch.column("x"), np.int64), found)
        if found.n:
            yield from spectrum_table(TaskContext.get().partitionId(), found).to_batches()

    def merge(rows: pa.Table) -> pa.Table:
        return spectrum_table(rows["part"][0].as_py() // MERGED, reduce(merged, spectra_in(rows)))

    spectra = written(fit.select("x").mapInArrow(read, SPECTRUM), "spectra")
    while spectra.count() > MERGED:
        spectra = written(spectra.groupBy(F.expr(f"part div {MERGED}")).applyInArrow(merge, SPECTRUM), "spectra")
    return reduce(merged, spectra_in(spectra.orderBy("part").toArrow()), empty_spectrum(width))


def projected_covariance(fit: DataFrame, mean: np.ndarray, directions: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all vectors as seen along some directions, centred before multiplying."""
    size = directions.shape[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            seen = (matrix(batch.column("x")) - mean) @ directions
            total += seen.T @ seen
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "value"])

    sums = fit.select("x").mapInArrow(read, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros((size, size))
    result[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy() / n
    return (result + result.T) / 2


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Append to each row, for each of the ``components`` main directions, its whitened coordinate.

    ``vectors`` has a column ``vector``.  Its entries are taken as integers, ``scale`` times the entry rounded
    down, and every different vector counts once for the mean and the covariance.  The columns added, which
    replace any of the same name, are ``component`` (from 1, by falling variance), ``n`` (different vectors), ``deviation`` (squared
    distance from the mean, times n squared; null if that does not fit a long), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest difference between the covariance of the
    whitened coordinates and the identity).  ``vector`` itself is left out.

    Rows whose vector is null, empty, holds a null or an entry that is not finite, or has another length than most,
    are left out, so an empty table gives no rows.  A direction without variance has ``whitened`` null, and if all
    vectors are equal ``explained`` and ``identity_error`` are null too.
    """
    made = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    kept = [column(c) for c in vectors.columns if c.lower() not in {"vector", "x", *made}]
    whole = F.transform("vector", lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where(USABLE).where("size(vector) > 0").select(*kept, whole.alias("x"))
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = ", ".join([*(f"{column(f.name)} {f.dataType.simpleString()}" for f in rows.drop("x").schema), *(f"{k} {v}" for k, v in made.items())])
    if not length:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["width"])
    fit = written(rows.select("x").distinct(), "fit")
    spectrum = spectrum_of(fit, length["width"])
    n, sums, mean = spectrum.n, spectrum.sums, spectrum.sums / spectrum.n

    basis, _ = np.linalg.qr(spectrum.basis)
    values, turn = np.linalg.eigh(projected_covariance(fit, mean, basis, n))
    main = np.argsort(-values, kind="stable")[:components]
    total, values, directions = values.sum(), values[main], basis @ turn[:, main]
    varies = values > 1e-12 * max(total, 0)
    scaled = directions[:, varies] / np.sqrt(values[varies])
    error = np.abs(projected_covariance(fit, mean, scaled, n) - np.eye(varies.sum())).max() if varies.any() else None
    explained = [v / total if varies.any() else None for v in np.maximum(values, 0)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), np.int64)
            seen = np.full((len(x), len(values)), np.nan)
            seen[:, varies] = (x - mean) @ scaled
            apart = x * n - sums
            fits = np.square((x - mean) * n).sum(1) < 2.0**63
            each = lambda per_row: np.repeat(per_row, len(values))
            copies = batch.drop_columns(["x"]).take(pa.array(each(np.arange(len(x)))))
            added = [
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(seen.size, n)),
                pa.array(each((apart * apart).sum(1)), mask=each(~fits)),
                pa.array(seen.ravel(), mask=np.isnan(seen.ravel())),
                pa.array(explained * len(x), pa.float64()),
                pa.array([error] * seen.size, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([*copies.columns, *added], [*copies.schema.names, *made])

    return rows.mapInArrow(project, schema)


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding along the four main directions."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector")))
