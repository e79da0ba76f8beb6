"""Exact-size stratified sampling without ranking whole strata.

Each row gets a pseudo-random number ``u`` in [0, 1) from a hash of its key and a seed, so
the choice is repeatable and every row of a stratum is equally likely. The sample of a
stratum of ``n`` rows is its ``k = ceil(fraction * n)`` rows with the smallest ``u``.

Ranking a whole stratum would send it to one task, and one stratum may hold a large share
of the data. Instead two thresholds per stratum bracket the k-th smallest ``u``: rows
under the lower one are in for sure, rows between the two are ranked, and rows above the
upper one are out. The band between the thresholds holds about ``2 * z * sqrt(k)`` rows,
so only that many rows of a stratum meet in one task. A stratum whose band misses the
k-th value (probability below one in a million with ``z = 5``) is ranked in full, so the
sample size is always exact.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearlens.sources.tables import written

_MANTISSA = (1 << 53) - 1


def uniform_hash(key_cols, seed: int) -> Column:
    """A repeatable pseudo-random double in [0, 1) per key and seed."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    return (h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))).cast("double")


def stratified_sample(rows: DataFrame, strata, key_cols, fraction: float = 0.01,
                      seed: int = 42, z: float = 5.0) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows from each stratum of ``n`` rows, uniformly."""
    strata, key_cols = list(strata), list(key_cols)
    ranked = rows.withColumn("_u", uniform_hash(key_cols, seed))
    sizes = (ranked.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint")))
    margin = F.lit(z) * F.sqrt(F.col("_k")) + F.lit(1.0)
    bounds = (sizes
              .withColumn("_lo", F.greatest(F.lit(0.0), (F.col("_k") - margin) / F.col("_n")))
              .withColumn("_hi", F.least(F.lit(1.0), (F.col("_k") + margin) / F.col("_n"))))
    bounds = written(bounds)
    joined = ranked.join(bounds, strata)
    zoned = (joined.where(F.col("_u") <= F.col("_hi"))
             .withColumn("_sure", F.col("_u") < F.col("_lo")))
    # Per stratum, over all its rows: rows surely in, and rows up to the upper threshold.
    checked = (joined.groupBy(*strata)
               .agg(F.max("_k").alias("_k"),
                    F.count(F.when(F.col("_u") < F.col("_lo"), 1)).alias("_m"),
                    F.count(F.when(F.col("_u") <= F.col("_hi"), 1)).alias("_c")))
    failed = checked.where((F.col("_m") > F.col("_k")) | (F.col("_c") < F.col("_k")))
    needs = written(checked.select(*strata, (F.col("_k") - F.col("_m")).alias("_need")))
    band = zoned.where(~F.col("_sure")).join(needs, strata)
    w = Window.partitionBy(*strata).orderBy("_u", *key_cols)
    picked = band.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_need"))
    cols = list(rows.columns)
    result = zoned.where(F.col("_sure")).select(*cols).unionByName(picked.select(*cols))
    failed_rows = failed.select(*strata).collect()
    if failed_rows:
        # Rare: rank the affected strata in full.
        bad = written(failed.select(*strata, "_k"))
        redo = (ranked.join(bad, strata)
                .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k")))
        result = (result.join(bad.select(*strata), strata, "left_anti")
                  .unionByName(redo.select(*cols)))
    return result