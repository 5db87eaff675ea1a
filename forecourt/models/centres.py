"""Predefined or fitted segment centres, and assignment of rows to the nearest centre."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.functions.distance import nearest, nearest_of_many
from forecourt.functions.sql_text import quoted
from forecourt.layout import RESULT_COLUMNS, Layout, sale_layout_of
from forecourt.operators.encoding import select_with_optimiser_barrier, to_features
from forecourt.session import create_small_dataframe

# Up to this many coordinates, inlining the centres in the query is faster than passing rows to NumPy.
MAX_COMPILED_VALUES = 400


@dataclass(frozen=True)
class Centres:
    """Cluster centres in the feature space of ``layout``, keyed by segment ID.

    The centres are embedded in the query, so assigning rows requires no join or shuffle.
    """

    layout: Layout
    points: Mapping[int, tuple[float, ...]]

    @classmethod
    def from_table(cls, table: DataFrame, layout: Layout) -> Centres:
        """Load centres from a table with a ``segment`` column and one column per feature."""
        rows = table.select("segment", *layout.features).collect()
        return cls(layout, {row[0]: tuple(row[1:]) for row in sorted(rows)})

    @classmethod
    def from_sale_table(cls, table: DataFrame) -> Centres:
        """Load sale centres from a predefined table or job report, inferring the layout from its columns."""
        return cls.from_table(
            table, sale_layout_of([c for c in table.columns if c not in RESULT_COLUMNS])
        )

    @classmethod
    def from_model(cls, model: KMeansModel | None, layout: Layout) -> Centres:
        """Extract the centres of a fitted model. The result is empty if ``model`` is None."""
        cluster_centres = [] if model is None else model.clusterCenters()
        return cls(
            layout,
            {
                segment: tuple(point.tolist())
                for segment, point in enumerate(cluster_centres)
            },
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        feature_schema = ", ".join(
            f"{quoted(name)} double" for name in self.layout.features
        )
        rows = [(segment, *point) for segment, point in self.points.items()]
        return create_small_dataframe(spark, rows, f"segment bigint, {feature_schema}")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and its squared distance, ``sq_distance``, to feature rows.

        Ties go to the lowest segment ID. If there are no centres, the result is empty.
        """
        if not self.points:
            # Unlike limit(0), this also works on a streaming DataFrame.
            empty_df = select_with_optimiser_barrier(df, where=lit(False))
            return empty_df.selectExpr("*", "0L AS segment", "0D AS sq_distance")
        features = self.layout.features
        find_nearest = (
            nearest
            if len(self.points) * len(features) <= MAX_COMPILED_VALUES
            else nearest_of_many
        )
        assigned = df.withColumn("_nearest", find_nearest(features, self.points))
        return assigned.select("*", "_nearest.segment", "_nearest.sq_distance").drop(
            "_nearest"
        )

    def place(self, df: DataFrame, keep: Sequence[str] = ("row_seq",)) -> DataFrame:
        """Encode raw string columns as features, drop invalid rows and ``assign`` segments."""
        return self.assign(to_features(df, self.layout, keep))
