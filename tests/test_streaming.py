"""Check that streams produce the same tables regardless of row order, batching and restarts."""

import random
from contextlib import nullcontext

import numpy as np
import pytest

from forecourt.cli import get_plans
from forecourt.jobs.loading import import_lead_uploads
from forecourt.layout import LEADS, SALES
from forecourt.operators.encoding import to_features
from forecourt.plans import live, scoring
from forecourt.session import setting
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import Tables
from forecourt.streaming.leads import count_by_day, load_dropped_files
from tests.awkward import make_edge_case_tables, lead_uploads
from tests.support import (
    assert_same_rows,
    append_table_file,
    hours_after_start,
    lead,
    to_matrix,
    read_table,
    sale,
    select,
    sq_distances,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together

FEEDS = ("new_leads", "new_sales", "outside_scores")


@pytest.fixture(autouse=True)
def few_state_partitions_and_a_far_time_zone(spark):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "2"),
        setting(spark, "spark.sql.session.timeZone", "Pacific/Honolulu"),
    ):
        yield


@pytest.fixture
def in_three_deliveries(spark, interrupted, tmp_path):
    """Run a plan on three batches of randomly ordered edge-case rows, interrupting the second before it commits."""

    def run(plan, output, table_name, after_each=lambda folder: None):
        tables = make_edge_case_tables()
        feeds = {
            name: random.Random(1).sample(tables[name], len(tables[name]))
            for name in FEEDS
        }
        static_tables = {
            name: rows for name, rows in tables.items() if name not in FEEDS
        }
        folder = write_tables(tmp_path / plan.__name__ / table_name, **static_tables)
        for batch_index in range(3):
            for name, rows in feeds.items():
                append_table_file(folder, name, rows[batch_index::3])
            with (
                interrupted.at(f"{output}/{table_name}")
                if batch_index == 1
                else nullcontext()
            ):
                result = plan(spark, folder, output)
            after_each(folder)
        return result

    return run


def test_replaying_committed_batch_is_idempotent(spark, interrupted, tmp_path, output):
    folder = write_tables(tmp_path, new_sales=[sale(1, "a"), sale(2, "b")])
    with interrupted.at(f"{output}/catalog", committed=True):
        live.stream_segment_catalog(spark, folder, output)
    append_table_file(folder, "new_sales", [sale(2, "b"), sale(3, "c")])
    assert collect_sorted_tuples(
        live.stream_segment_catalog(spark, folder, output), "sale_rows"
    ) == [(3,)]


def test_link_is_retracted_when_buyer_changes_segment(spark, tmp_path, output):
    folder = write_tables(
        tmp_path, new_leads=[lead(1, "a", age="20")], new_sales=[sale(5, "a")]
    )
    assert collect_sorted_tuples(
        live.stream_segment_affinity(spark, folder, output)
    ) == [(0, 1, 1)]
    append_table_file(
        folder, "new_sales", [sale(6, "a", price="40000"), sale(4, "a", price="10000")]
    )
    assert collect_sorted_tuples(
        live.stream_segment_affinity(spark, folder, output)
    ) == [(0, 3, 1)]


def test_late_sales_on_either_side_of_window_leave_conversion_unchanged(
    spark, tmp_path, output
):
    sales = [
        sale(day, "a", booked_at=hours_after_start(24 * day)) for day in (135, 145)
    ]
    folder = write_tables(
        tmp_path,
        new_leads=[lead(1, "a", captured_at=hours_after_start(24 * 125))],
        new_sales=sales,
    )
    before = collect_sorted_tuples(live.stream_lead_conversions(spark, folder, output))
    append_table_file(
        folder,
        "new_sales",
        [sale(day, "a", booked_at=hours_after_start(24 * day)) for day in (100, 170)],
    )
    assert (
        collect_sorted_tuples(live.stream_lead_conversions(spark, folder, output))
        == before
        == [(1, "a", 135, 864_000)]
    )


@pytest.mark.parametrize(
    "plan",
    [live.stream_recommend, live.stream_segment_catalog, live.stream_sale_centres],
)
def test_output_is_empty_without_preset_centres(spark, tmp_path, plan):
    feeds = {"new_leads": [lead(1, "a")], "new_sales": [sale(1, "a")]}
    assert plan(
        spark, write_tables(tmp_path, lead_presets=[], sale_presets=[], **feeds)
    ).isEmpty()


def test_running_stream_processes_new_files(spark, tmp_path, output):
    tables = Tables(spark, write_tables(tmp_path))
    stream = count_by_day(
        tables.feed("new_leads"), tables.lead_presets, output, every="0 seconds"
    )
    try:
        for count in (1, 2):
            append_table_file(
                tmp_path,
                "new_leads",
                [lead(count, "a", captured_at=hours_after_start(1))],
            )
            stream.query.processAllAvailable()
            assert collect_sorted_tuples(stream.result(), "lead_rows") == [(count,)]
    finally:
        stream.query.stop()


def test_sale_centres_update_incrementally_per_batch(
    awkward, in_three_deliveries, output
):
    sales_snapshots = []

    def record_sales_snapshot(folder):
        sales_snapshots.append(
            select(folder, "FROM sale_vectors WHERE source = 'new_sales'")
        )

    result = in_three_deliveries(
        live.stream_sale_centres, output, "centres", record_sales_snapshot
    )

    centres = to_matrix(read_table(awkward, "sale_presets"), SALES.features)
    segment_by_seq = {}
    for sales in sales_snapshots:
        points = to_matrix(sales, SALES.features)
        nearest = zip(
            sales["row_seq"].to_pylist(), sq_distances(points, centres).argmin(1)
        )
        segments = np.array(
            [segment_by_seq.setdefault(seq, segment) for seq, segment in nearest]
        )
        for segment in set(segments):
            centres[segment] = points[segments == segment].mean(0)
    result = result.toArrow().sort_by("segment")
    np.testing.assert_allclose(to_matrix(result, SALES.features), centres)
    assert (
        result["members"].to_pylist()
        == np.bincount(segments, minlength=len(centres)).tolist()
    )
    assert set(result["sale_rows"].to_pylist()) == {len(segment_by_seq)}


def test_streaming_scores_match_batch_scores(
    spark, awkward, in_three_deliveries, output
):
    result = in_three_deliveries(live.stream_score_leads, output, "scores")
    assert_same_rows(
        result.drop("captured_at"), scoring.score_new_leads(spark, awkward)
    )
    rejected_df = StoredTable(spark, f"{output}/quarantine").read()
    combined_df = result.select("row_seq", "captured_at").union(
        rejected_df.select("row_seq", "captured_at")
    )
    assert_same_rows(
        combined_df, read_table(awkward, "new_leads").select(["row_seq", "captured_at"])
    )


def test_uploaded_files_are_ingested_exactly_once(
    spark, interrupted, table, tmp_path, output
):
    uploads = [
        row | {"file_name": f"dealer {n}%41.csv"}
        for n, row in enumerate(lead_uploads())
    ]
    uploads += [{"file_name": f"nothing {n}.csv", "body": ""} for n in range(3)]
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_to_inbox(files):
        for file in files:
            (inbox / file["file_name"]).write_bytes(file["body"].encode())

    write_to_inbox(uploads[:-1:2])
    with interrupted.at(f"{output}/leads"):
        load_dropped_files(spark, str(inbox), output)
    write_to_inbox(uploads[1:-1:2])
    load_dropped_files(spark, str(inbox), output)
    write_to_inbox(uploads[-1:])
    loaded_df = load_dropped_files(spark, str(inbox), output)

    batch_lines_df = import_lead_uploads(table("lead_uploads", uploads), output)
    assert_same_rows(
        loaded_df, to_features(batch_lines_df, LEADS, ["file_name", "line_no"])
    )
    rejected = collect_sorted_tuples(
        StoredTable(spark, f"{output}/quarantine").read(),
        "reason",
        "file_name",
        "line_no",
    )
    assert len(rejected) == len(set(rejected))
    batch_rejected_df = (
        StoredTable(spark, f"{output}/lead_lines").read().filter("verdict = 'rejected'")
    )
    malformed = [row for row in rejected if row[0] != "bad_number"]
    assert malformed == collect_sorted_tuples(
        batch_rejected_df, "reason", "file_name", "line_no"
    )
    reasons = {row[0] for row in rejected}
    assert reasons == {
        "bad_header",
        "bad_number",
        "broken_quotes",
        "empty",
        "wrong_width",
    }


def test_retrained_model_is_promoted_only_if_better(
    spark, interrupted, tmp_path, output
):
    def make_leads(start, count, **fields):
        return [
            lead(n, str(n), age=str(20 + n % 2 * 40), **fields)
            for n in range(start, start + count)
        ]

    # Simulate concept drift: younger leads converted historically, but older ones do in the larger new dataset.
    past_sales = [sale(n, str(n)) for n in range(0, 60, 2)]
    folder = write_tables(tmp_path, past_leads=make_leads(0, 60), past_sales=past_sales)

    def run():
        history = live.stream_retrain_buyer_model(spark, folder, output)
        return history, StoredTable(spark, f"{output}/scores").read()

    append_table_file(
        folder, "new_leads", make_leads(100, 400, captured_at=hours_after_start(0))
    )
    run()
    buyer_ids = [*range(101, 500, 2), 1001]
    append_table_file(
        folder,
        "new_sales",
        [sale(n, str(n), booked_at=hours_after_start(800)) for n in buyer_ids],
    )
    append_table_file(
        folder, "new_leads", make_leads(1000, 2, captured_at=hours_after_start(799))
    )
    with interrupted.at(f"{output}/versions"):
        run()
    append_table_file(
        folder,
        "new_sales",
        [
            sale(n, "stranger", booked_at=hours_after_start(801))
            for n in range(600, 605)
        ],
    )
    append_table_file(
        folder, "new_leads", make_leads(2000, 2, captured_at=hours_after_start(801))
    )
    history, scores = run()

    # The two leads that arrived with the first sales were scored before the model was retrained on those sales.
    assert collect_sorted_tuples(
        history, "version", "promoted", "live_version", "arrived_sales", "leads_scored"
    ) == [
        (0, True, 0, 0, 402),
        (1, True, 1, 201, 2),
        (2, False, 1, 206, 0),
    ]
    # Both are under 30 days old, so neither is a labelled example yet, even though one converted immediately.
    assert collect_sorted_tuples(
        history.selectExpr("training_examples + held_out_examples")
    ) == [(60,), (460,), (460,)]
    older_customer_predictions = (
        scores.filter("row_seq % 2 = 1").select("version", "prediction").distinct()
    )
    assert collect_sorted_tuples(older_customer_predictions) == [(0, 0.0), (1, 1.0)]
