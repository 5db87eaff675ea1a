import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.layout import SALES
from forecourt.plans.recommendation import dealer_sales_offers_job
from forecourt.plans.sql import get_plan_sql
from forecourt.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    to_matrix,
    read_table,
    run_sql,
    select,
    sq_distances,
)

pytestmark = pytest.mark.together

PADDING = "".join(map(chr, range(33)))


def number(cell):
    if cell in (None, "NA"):
        return 0.0
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip(PADDING), re.ASCII
    )
    return float(cell.strip(PADDING)) + 0.0 if is_decimal else math.nan


def reference_sales(folder):
    """Return the measure count and a mapping of (file name, line number) to (customer ID, features)."""
    rows = run_sql(folder, get_plan_sql("read_sales")).to_pylist()
    width = max([1, *(row["measure_no"] for row in rows)])
    sales = {}
    for row in rows:
        codes = [
            float(SALES.dictionary.get((row[name] or "").strip(PADDING), 0))
            for name in SALES.labels
        ]
        customer_id = "0" if row["customer_id"] == "NA" else row["customer_id"]
        _, features = sales.setdefault(
            (row["file_name"], row["line_no"]), (customer_id, codes + [0.0] * width)
        )
        if row["measure_no"]:
            features[1 + row["measure_no"]] = number(row["measure_value"])
    return width, dict(sorted(sales.items()))


def reference_offers(folder, width, sales):
    vectors = np.array([features for _, features in sales.values()]).reshape(
        -1, 2 + width
    )
    holdout_mask = np.array(
        [
            int(hashlib.md5(f"1:{f}:{n}".encode()).hexdigest()[:8], 16) % 100 >= 80
            for f, n in sales
        ],
        bool,
    )
    presets = read_table(folder, "sale_presets").sort_by("segment")
    centroids = np.pad(to_matrix(presets, SALES.features), [(0, 0), (0, width - 1)])
    for _ in range(20):
        prev_centroids = centroids.copy()
        assignments = sq_distances(vectors[~holdout_mask], centroids).argmin(1)
        for cluster in set(assignments):
            centroids[cluster] = vectors[~holdout_mask][assignments == cluster].mean(0)
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= 1e-4:
            break

    latest_segments, catalog = {}, {}
    for (line_key, (customer_id, features)), distances, is_held_out in zip(
        sales.items(), sq_distances(vectors, centroids), holdout_mask
    ):
        latest_segments[customer_id] = segment = presets["segment"][
            distances.argmin()
        ].as_py()
        labels = [
            {float(c): label for label, c in SALES.codes[name].items()}.get(x)
            for name, x in zip(SALES.labels, features)
        ]
        if is_held_out:
            catalog[segment, *labels, tuple(features[2:])] = line_key, distances.min()
    leads = select(
        folder,
        "SELECT customer_id, segment FROM last_leads WHERE source = 'past_leads'",
    ).to_pylist()
    pair_counts = Counter(
        (row["segment"], latest_segments.get(row["customer_id"])) for row in leads
    )
    for segment_pair, buyer_count in pair_counts.items():
        for (segment, *labels, measures), (line_key, distance) in catalog.items():
            if segment == segment_pair[1]:
                yield from (
                    (*segment_pair, buyer_count, *line_key, *labels, *measure, distance)
                    for measure in enumerate(measures, 1)
                )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_offers_match_reference_implementation(spark, folders, output, tables):
    actual = dealer_sales_offers_job(spark, folders[tables], output).toArrow()
    width, all_sales = reference_sales(folders[tables])
    valid_sales = {
        line_key: sale
        for line_key, sale in all_sales.items()
        if np.isfinite(sale[1]).all()
    }
    expected = [
        dict(zip(actual.column_names, row))
        for row in reference_offers(folders[tables], width, valid_sales)
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
    assert expected or tables != "medium"

    assert len(StoredTable(spark, f"{output}/sale_presets").read().columns) == 3 + width
    quarantined = (
        StoredTable(spark, f"{output}/sale_lines")
        .read()
        .filter("reason = 'bad_number'")
    )
    assert quarantined.count() == len(all_sales) - len(valid_sales)
