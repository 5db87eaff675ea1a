"""Generate offers for each lead segment from dealer sale files with varying column counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from forecourt.functions.cells import all_numeric_or_missing
from forecourt.functions.csv_text import extract_field
from forecourt.functions.splits import is_held_out, split_bucket
from forecourt.layout import SALE_HEADERS, Layout, build_sale_layout
from forecourt.models.centres import Centres
from forecourt.models.kmeans import TrainingPoints
from forecourt.operators import affinity
from forecourt.operators.encoding import to_features
from forecourt.operators.skew import lookup_join
from forecourt.session import run_concurrently
from forecourt.sources import uploads
from forecourt.sources.quarantine import write_partitioned_by_validity
from forecourt.sources.stored import store


def _import_sales(files: DataFrame, path: str) -> tuple[DataFrame, Layout]:
    """Write all lines partitioned by validity, and return the valid rows and their layout.

    The layout fits the file with the most columns. Numeric columns are matched by position
    rather than by header, and the first is the price.
    """
    lines = uploads.parse_upload_lines(files, uploads.is_sale_header)
    max_fields = (
        lines.filter("reason IS NULL").agg(F.max(array_size("fields"))).first()[0] or 0
    )
    layout = build_sale_layout(
        [
            "price",
            *[f"number_{n}" for n in range(2, max_fields - len(SALE_HEADERS) + 1)],
        ]
    )

    parsed = lines.withColumns(
        {name: extract_field("fields", i) for i, name in enumerate(layout.cells)}
    )
    validated = parsed.withColumn(
        "reason",
        coalesce("reason", when(~all_numeric_or_missing(layout.numbers), "bad_number")),
    )
    is_valid = col("reason").isNull()
    output_rows = validated.withColumn("line", when(~is_valid, col("line"))).drop(
        "header", "fields"
    )
    return write_partitioned_by_validity(output_rows, is_valid, path).valid, layout


def _align_presets_to_layout(presets: Centres, layout: Layout) -> Centres:
    """Zero-pad or truncate the preset centres to the number of features in ``layout``."""
    num_features = len(layout.features)
    padded = {
        segment: (*point, *[0.0] * num_features)[:num_features]
        for segment, point in presets.points.items()
    }
    return Centres(layout, padded)


def generate_dealer_offers(
    files: DataFrame,
    leads: DataFrame,
    lead_presets: Centres,
    sale_presets: Centres,
    output: str,
) -> DataFrame:
    """Refit the sale presets on the uploaded sales, and offer each lead segment its linked held-out items.

    Writes ``sale_lines``, ``sale_presets``, ``links``, ``catalog`` and ``offers``. Returns ``offers``, with
    one row per link, item and numeric measure. Sales are ordered by file name, then line number.
    """
    sales, layout = _import_sales(files, f"{output}/sale_lines")
    held_out = is_held_out(split_bucket(concat_ws(":", "file_name", "line_no")))
    training_points = TrainingPoints(
        to_features(sales.filter(~held_out), layout, keep=()), layout
    )
    refitted, _ = training_points.refine(_align_presets_to_layout(sale_presets, layout))
    centres = Centres.from_sale_table(
        store(refitted.to_table(files.sparkSession), f"{output}/sale_presets")
    )

    # Include the distance in the sort key so it is carried through to the sale's catalog item.
    sort_key = struct("file_name", "line_no", "sq_distance")
    segmented_sales = centres.place(sales, ["file_name", "line_no"]).withColumn(
        "row_seq", sort_key
    )
    customer_segments = affinity.latest_segments(
        lead_presets.place(leads), segmented_sales
    )
    items = affinity.segment_catalog(
        segmented_sales.filter(held_out), centres.layout
    ).select("*", "last_seq.*")
    links, catalog = run_concurrently(
        files.sparkSession,
        partial(store, affinity.segment_links(customer_segments), f"{output}/links"),
        partial(store, items.drop("last_seq"), f"{output}/catalog"),
    )

    measures = [
        struct(lit(position).alias("measure_no"), col(name).alias("measure_value"))
        for position, name in enumerate(centres.layout.numbers, start=1)
    ]
    item_cols = [*centres.layout.labels, inline(array(*measures))]
    linked_items = lookup_join(
        catalog, links, ["sale_segment"], spread=struct("file_name", "line_no")
    )
    offers = linked_items.select(
        *links.columns, "file_name", "line_no", *item_cols, "sq_distance"
    )
    return store(offers, f"{output}/offers")
