"""Squared Euclidean distances from a row's feature columns to fixed points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, greatest, least, struct

from forecourt.functions.sql_text import literal, quoted


def sq_distance(features: Sequence[str], point: Sequence[float]) -> Column:
    terms = [
        f"pow({quoted(name)} - {literal(coord)}, 2D)"
        for name, coord in zip(features, point, strict=True)
    ]
    distance = expr(" + ".join(terms))
    # Repeating the expression triggers subexpression elimination, which evaluates it once in its own
    # generated method. Inlined, the distances to seven centres make a method too large for the JVM to compile.
    return greatest(distance, distance)


def nearest(features: Sequence[str], centres: Mapping[int, Sequence[float]]) -> Column:
    """Return a ``(sq_distance, segment)`` struct for the nearest centre. Ties go to the lowest segment id."""
    candidates = [
        struct(
            sq_distance(features, centre).alias("sq_distance"),
            expr(f"{segment}L AS segment"),
        )
        for segment, centre in centres.items()
    ]
    return least(*candidates) if len(candidates) > 1 else candidates[0]


def nearest_of_many(
    features: Sequence[str], centres: Mapping[int, Sequence[float]]
) -> Column:
    """Compute exactly the same result as ``nearest`` with NumPy, avoiding per-centre code generation."""
    sorted_centres = sorted(centres.items())

    def find_nearest_centre(batch: pa.Array) -> pa.Array:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.flatten()]
        min_distances = np.full(len(batch), np.inf)
        segments = np.full(len(batch), sorted_centres[0][0])
        for segment, centre in sorted_centres:
            distances = sum(
                (column - coord) ** 2
                for column, coord in zip(columns, centre, strict=True)
            )
            is_closer = distances < min_distances
            min_distances[is_closer], segments[is_closer] = (
                distances[is_closer],
                segment,
            )
        return pa.StructArray.from_arrays(
            [min_distances, segments], ["sq_distance", "segment"]
        )

    return arrow_udf(find_nearest_centre, "sq_distance double, segment bigint")(
        struct(*map(quoted, features))
    )
