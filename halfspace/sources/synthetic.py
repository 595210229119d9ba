"""Deterministic synthetic datasets of any size. Random values depend only on the seed and the row id."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.numeric import clip
from halfspace.functions.randomness import normal, uniform


@dataclass(frozen=True)
class RadialBand:
    """Distribution of points with one label: a uniform radius in a range, plus Gaussian jitter on each axis."""

    label: int
    min_radius: float
    max_radius: float
    jitter: float


# Mean of each measurement for dogs (label 0) and cats (label 1).
PET_MEANS = {"whisker_length": (5.0, 8.0), "ear_flappiness_index": (8.0, 5.0)}

# Disc-and-ring dataset parameters: a 58:60 class ratio, two mislabelled points per noise band
# for every 118 points, and the range that all coordinates are clipped to.
DISC = RadialBand(label=1, min_radius=0.0, max_radius=0.3, jitter=0.05)
RING = RadialBand(label=0, min_radius=0.4, max_radius=0.8, jitter=0.05)
NOISE_BANDS = {
    "inner_noise": RadialBand(label=0, min_radius=0.25, max_radius=0.35, jitter=0.03),
    "outer_noise": RadialBand(label=1, min_radius=0.4, max_radius=0.5, jitter=0.03),
}
DISC_PARTS, RING_PARTS, NOISE_PARTS = 58, 60, 2
FEATURE_RANGE = (-0.9, 0.999)


def gaussian_classes(
    spark: SparkSession,
    rows_per_class: int,
    means: Mapping[str, Sequence[float]] = PET_MEANS,
    deviation: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Generate ``row_id``, one Gaussian feature per entry of ``means``, and ``label``. Label 0 gets the lowest ids."""
    row_id, label = F.col("row_id"), F.col("label")
    labeled_df = (
        spark.range(2 * rows_per_class)
        .toDF("row_id")
        .withColumn("label", (row_id >= rows_per_class).cast("int"))
    )
    features = [
        (
            F.when(label == 0, mean_0).otherwise(mean_1)
            + deviation * normal(row_id, seed, name)
        ).alias(name)
        for name, (mean_0, mean_1) in means.items()
    ]
    return labeled_df.select(row_id, *features, label)


def generate_band_points(
    spark: SparkSession, ids: range, band: RadialBand, seed: int, rng_stream: str
) -> DataFrame:
    """Generate ``row_id``, ``feature1``, ``feature2`` and ``label`` for each id, at a uniformly random angle in the band."""
    row_id = F.col("row_id")
    radius = band.min_radius + (band.max_radius - band.min_radius) * uniform(
        row_id, seed, f"{rng_stream}/radius"
    )
    angle = math.tau * uniform(row_id, seed, f"{rng_stream}/angle")
    features = [
        clip(
            radius * axis + band.jitter * normal(row_id, seed, f"{rng_stream}/{name}"),
            *FEATURE_RANGE,
        ).alias(name)
        for name, axis in (("feature1", F.cos(angle)), ("feature2", F.sin(angle)))
    ]
    return (
        spark.range(ids.start, ids.stop)
        .toDF("row_id")
        .select(row_id, *features, F.lit(band.label).alias("label"))
    )


def ring_classes(
    spark: SparkSession,
    n_rows: int,
    disc: RadialBand = DISC,
    ring: RadialBand = RING,
    seed: int = 42,
) -> DataFrame:
    """Generate a disc of one class inside a ring of the other. The classes are not linearly separable."""
    n_disc_rows = n_rows * DISC_PARTS // (DISC_PARTS + RING_PARTS)
    disc_df = generate_band_points(spark, range(n_disc_rows), disc, seed, "disc")
    return disc_df.unionByName(
        generate_band_points(spark, range(n_disc_rows, n_rows), ring, seed, "ring")
    )


def add_boundary_noise(
    points: DataFrame,
    id_column: str,
    bands: Mapping[str, RadialBand] = NOISE_BANDS,
    seed: int = 42,
) -> DataFrame:
    """Append mislabelled points near the class boundary to test robustness to label noise.

    A leading ``origin`` column holds ``given`` for the unchanged input rows and the band's name for
    the generated rows, whose ids start at 0 within each band.
    """
    rows_per_band = -(-points.count() * NOISE_PARTS // (DISC_PARTS + RING_PARTS))
    dfs_by_origin = {"given": points}
    for origin, band in bands.items():
        noise_df = generate_band_points(
            points.sparkSession, range(rows_per_band), band, seed, origin
        )
        dfs_by_origin[origin] = noise_df.withColumnRenamed("row_id", id_column)
    tagged_dfs = [
        df.select(F.lit(origin).alias("origin"), "*")
        for origin, df in dfs_by_origin.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
