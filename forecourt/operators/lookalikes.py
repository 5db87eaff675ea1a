"""Approximate nearest-neighbour search for the past buyers most similar to each lead.

To avoid a cross join, the feature space is partitioned into cells with similar numbers of buyers,
and each cell's buyers are cogrouped with the leads that query it. The first pass searches the cell
containing the lead. The resulting distance bound determines which other cells could contain a
significantly closer buyer, and the second pass searches only those.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftleft, xxhash64

from forecourt.functions.neighbours import KDTree, to_matrix, find_nearest_neighbours
from forecourt.layout import LEADS, SALES
from forecourt.operators.encoding import decode, to_features
from forecourt.operators.ordered import latest_per_customer, top_per_group
from forecourt.operators.skew import HotKeys
from forecourt.session import (
    materialise,
    resolve_output_folder,
    ship_package,
    shuffle_partitions,
)
from forecourt.sources.folders import ArrowFolder

NUM_LOOKALIKES = 5
APPROXIMATION_FACTOR = 1.5

BUYERS_PER_CELL = 4_000
SAMPLED_PER_CELL = 32
MAX_SAMPLE = 500_000
_CELL_BITS = 32


def _route_to_boxes(
    batch: pa.RecordBatch, tree: KDTree, output_col: str
) -> pa.RecordBatch:
    """Emit each row for its own leaf and each leaf closer than ``reach``, with the leaf ID in ``output_col``."""
    leaf_matches = list(
        tree.reached(to_matrix(batch, LEADS.features), batch["reach"].to_numpy())
    )
    leaf_ids = np.concatenate(
        [np.full(len(row_indices), leaf_id) for leaf_id, row_indices in leaf_matches]
    )
    routed = batch.take(
        np.concatenate([row_indices for _, row_indices in leaf_matches])
    )
    return routed.append_column(output_col, pa.array(leaf_ids, pa.int64()))


class SpatialIndex:
    """Two-level k-d tree index that partitions buyers into cells of a size independent of the total.

    A bounded sample first splits the space into regions, roughly as many as there are cells per
    region. Executors then split each region into cells using a fixed-fraction sample and write the
    boundaries to the shared folder. Given enough buyers, every cell holds more than ``count``, so a
    lead's own cell always yields enough neighbours to bound the rest of its search.
    """

    def __init__(self, buyers: DataFrame, count: int, buyers_per_cell: int) -> None:
        spark = buyers.sparkSession
        buyer_hash = xxhash64("buyer_id")
        ship_package(spark)
        sample_modulus = math.ceil(buyers_per_cell / SAMPLED_PER_CELL)
        sample_size = buyers.count() / sample_modulus
        downsample_factor = math.ceil(
            max(math.sqrt(sample_size / SAMPLED_PER_CELL), sample_size / MAX_SAMPLE, 1)
        )

        def build_tree(sample: pa.Table) -> KDTree:
            return KDTree(
                to_matrix(sample.sort_by("buyer_id"), LEADS.features),
                count + 1,
                SAMPLED_PER_CELL,
            )

        def write_cell_tree(sample: pa.Table) -> pa.Table:
            filename = uuid.uuid4().hex
            with folder.create(filename) as out:
                out.write(pickle.dumps(build_tree(sample)))
            return pa.table({"region": sample["region"][:1], "borders": [filename]})

        sampled_buyers = buyers.filter(buyer_hash % sample_modulus == 0).select(
            "buyer_id", *LEADS.features, lit(0.0).alias("reach")
        )
        self._folder = folder = ArrowFolder.at(
            spark, resolve_output_folder(spark, None)
        )
        self._regions = build_tree(
            sampled_buyers.filter(
                buyer_hash % (sample_modulus * downsample_factor) == 0
            ).toArrow()
        )
        regions = self._in_regions(sampled_buyers).groupBy("region")
        self._borders = dict(
            regions.applyInArrow(
                write_cell_tree, "region bigint, borders string"
            ).collect()
        )
        self.buyers = self.at_home(buyers)

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` containing each row and materialise the result."""
        return materialise(
            self.in_reach(df.withColumn("reach", lit(0.0))).drop("reach")
        )

    def _in_regions(self, df: DataFrame) -> DataFrame:
        region_tree = self._regions

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _route_to_boxes(batch, region_tree, "region")
                for batch in batches
                if len(batch)
            )

        return df.mapInArrow(
            assign_regions, df.selectExpr("*", "bigint(NULL) AS region").schema
        )

    def in_reach(self, df: DataFrame) -> DataFrame:
        """Emit each row once for its own ``cell`` and once for every other cell closer than its ``reach``."""
        folder, tree_files = self._folder, self._borders

        def load_cell_tree(region: int) -> KDTree:
            if region not in tree_files:
                return KDTree(np.empty((0, len(LEADS.features))), 1, 1)
            with folder.open(tree_files[region]) as source:
                return pickle.loads(source.read())

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                region_runs = np.unique(
                    batch["region"], return_index=True, return_counts=True
                )
                for region, start, size in zip(*region_runs):
                    yield _route_to_boxes(
                        batch.slice(start, size), load_cell_tree(region), "cell"
                    )

        by_region = (
            self._in_regions(df)
            .hint("rebalance", "region")
            .sortWithinPartitions("region")
        )
        routed = by_region.mapInArrow(
            assign_cells, by_region.selectExpr("*", "bigint(NULL) AS cell").schema
        )
        return routed.withColumn(
            "cell", shiftleft("region", _CELL_BITS) + col("cell")
        ).drop("region")

    def search(self, probes: DataFrame, count: int, slack: float) -> DataFrame:
        """For each lead and cell in ``probes``, find the nearest buyers in that cell, excluding self-matches."""
        feature_cols = LEADS.features
        item_cols = SALES.features

        def search_cell(leads: pa.Table, buyers: pa.Table) -> pa.Table:
            buyers = buyers.sort_by("buyer_id")
            buyer_indices = distances = np.empty((len(leads), 0), dtype=np.int64)
            if len(leads) and len(buyers):
                queries = to_matrix(leads, feature_cols)
                points = to_matrix(buyers, feature_cols)
                buyer_indices, distances = find_nearest_neighbours(
                    queries, points, count + 1, slack
                )
            lead_indices = np.repeat(np.arange(len(leads)), buyer_indices.shape[1])
            matches = buyers.select(["buyer_id", *item_cols]).take(
                buyer_indices.ravel()
            )
            matches = matches.append_column(
                "customer_id", leads["customer_id"].take(lead_indices)
            )
            return matches.append_column(
                "sq_distance", pa.array(distances.ravel(), pa.float64())
            )

        hot_keys = HotKeys.find(probes, "cell")
        salted_probes = hot_keys.scatter(probes, "customer_id", "salt")
        replicated_buyers = hot_keys.replicate(self.buyers, "salt")
        num_partitions = shuffle_partitions(probes.sparkSession)
        group_cols = ["cell", "salt"]
        grouped = salted_probes.repartition(num_partitions, *group_cols).groupBy(
            *group_cols
        )
        grouped = grouped.cogroup(
            replicated_buyers.repartition(num_partitions, *group_cols).groupBy(
                *group_cols
            )
        )
        schema = f"buyer_id string, {' double, '.join(item_cols)} double, customer_id string, sq_distance double"
        return grouped.applyInArrow(search_cell, schema).filter(
            "customer_id <> buyer_id"
        )


def lookalike_buyers(
    past_leads: DataFrame,
    sales: DataFrame,
    new_leads: DataFrame,
    count: int = NUM_LOOKALIKES,
    slack: float = APPROXIMATION_FACTOR,
    buyers_per_cell: int = BUYERS_PER_CELL,
) -> DataFrame:
    """Return ``count`` similar past buyers for each new customer, with each buyer's latest purchase.

    ``slack`` is the approximation factor: the squared distance to a customer's last-ranked neighbour
    is at most ``slack`` times that of an exact search. A value of 1 makes the search exact.
    """
    latest_purchases = latest_per_customer(to_features(sales, SALES))
    buyers = latest_per_customer(to_features(past_leads, LEADS)).join(
        latest_purchases, "customer_id"
    )
    buyers = buyers.drop("row_seq").withColumnRenamed("customer_id", "buyer_id")
    # Ties are broken by lowest ID, so only the first count + 1 buyers with identical features can match.
    eligible = top_per_group(buyers, LEADS.features, ["buyer_id"], count + 1).drop(
        "place"
    )
    index = SpatialIndex(materialise(eligible), count, buyers_per_cell)

    def keep_nearest(matches: DataFrame) -> DataFrame:
        return top_per_group(
            matches, ["customer_id"], ["sq_distance", "buyer_id"], count
        )

    leads = latest_per_customer(to_features(new_leads, LEADS)).drop("row_seq")
    own_cell_probes = index.at_home(leads)
    first_pass = materialise(keep_nearest(index.search(own_cell_probes, count, slack)))

    bounds = first_pass.filter(col("place") == count).select(
        "customer_id", "sq_distance"
    )
    sq_radius = coalesce(col("sq_distance") / slack, lit(math.inf))
    bounded_probes = own_cell_probes.withColumnRenamed("cell", "home").join(
        bounds, "customer_id", "left"
    )
    other_cell_probes = index.in_reach(
        bounded_probes.withColumn("reach", sq_radius).drop("sq_distance")
    ).filter("cell <> home")
    second_pass = index.search(materialise(other_cell_probes), count, slack)

    nearest = keep_nearest(first_pass.drop("place").unionByName(second_pass))
    return decode(nearest, SALES).select(
        "customer_id", "place", "buyer_id", "sq_distance", *SALES.features
    )
