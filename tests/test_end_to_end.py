"""End-to-end tests for the CLI and the propensity and recommendation jobs (CSV to scores and offers)."""

from functools import partial
from pathlib import Path

import pytest

from forecourt import cli
from forecourt.jobs.loading import ingest
from forecourt.jobs.propensity import run_propensity
from forecourt.jobs.recommendation import run_recommendation
from forecourt.layout import LEADS, SALES
from forecourt.plans import scoring
from forecourt.plans.recommendation import recommend
from forecourt.plans.sql import get_plan_sql
from forecourt.session import run_concurrently
from forecourt.sources.commits import CommitLog
from forecourt.sources.csv_files import write_csv
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    ranking_area,
    read_table,
    run_sql,
    select,
    write_tables,
)

pytestmark = pytest.mark.together

INPUTS = {"past_leads": LEADS, "past_sales": SALES, "new_leads": LEADS}


def export_inputs_to_csv(spark, folder, target):
    for name, layout in INPUTS.items():
        write_csv(Tables(spark, folder).read(name), f"{target}/csv/{name}", layout)
    return f"{target}/csv"


def stored(spark, output, name):
    return StoredTable(spark, f"{output}/{name}").read()


def test_propensity_resumes_from_saved_model(
    spark, interrupted, medium, tmp_path, output
):
    csv_dir = export_inputs_to_csv(spark, medium, tmp_path)
    with interrupted.at(f"{output}/report"):
        run_propensity(spark, csv_dir, output)
    baseline, predicted = sorted(run_propensity(spark, csv_dir, output).collect())
    assert CommitLog(spark, f"{output}/buyer_model").count() == 1

    holdout = scoring.score_holdout(spark, medium).toArrow().to_pandas()
    is_true_positive = holdout.label[holdout.prediction == 1]
    assert (predicted.threshold, predicted.tp, predicted.fp) == (
        1,
        is_true_positive.sum(),
        (1 - is_true_positive).sum(),
    )
    assert (baseline.tp, baseline.fp) == (baseline.positives, baseline.negatives)
    assert baseline.tp + baseline.fp == len(holdout)
    assert predicted.area_roc == pytest.approx(
        ranking_area(holdout.prediction, holdout.label)
    )
    assert predicted.area_roc > 0.65

    assert [
        stored(spark, output, name).count() for name in ("pr_curve", "roc_curve")
    ] == [3, 4]
    valid = select(medium, "SELECT row_seq FROM valid_rows WHERE source = 'new_leads'")
    assert_same_rows(stored(spark, output, "scores").select("row_seq"), valid)
    rejected = stored(spark, output, "inputs/new_leads").where("verdict = 'rejected'")
    assert rejected.count() == len(read_table(medium, "new_leads")) - len(valid)


def assert_offers_match_saved_centres(spark, offers, folder, output, tmp_dir):
    tables = {name: read_table(folder, name) for name in INPUTS}
    for kind, layout in (("lead", LEADS), ("sale", SALES)):
        centroids = stored(spark, output, f"{kind}_centres").select(
            "segment", *layout.features
        )
        tables[f"{kind}_presets"] = centroids.toArrow()
    reference_dir = write_tables(tmp_dir / "with_centres", **tables)
    assert_same_rows(offers, run_sql(reference_dir, get_plan_sql("recommend")))
    for name, plan in (("links", "segment_affinity"), ("catalog", "segment_catalog")):
        assert_same_rows(
            stored(spark, output, name), run_sql(reference_dir, get_plan_sql(plan))
        )


def test_recommendation_covers_most_leads_and_items(spark, medium, tmp_path, output):
    offers = run_recommendation(
        spark, export_inputs_to_csv(spark, medium, tmp_path), output
    )
    assert_offers_match_saved_centres(spark, offers, medium, output, tmp_path)
    customer_count = offers.select("customer_id").distinct().count()
    assert customer_count == stored(spark, output, "offers").count()
    assert customer_count >= 0.95 * len(
        select(medium, "FROM last_leads WHERE source = 'new_leads'")
    )
    items = select(medium, "SELECT DISTINCT model, colour, price FROM catalog_items")
    assert offers.select(*SALES.features).distinct().count() >= 0.8 * len(items)


def test_recommendation_resumes_from_saved_models(
    spark, interrupted, awkward, tmp_path, output
):
    csv_dir = export_inputs_to_csv(spark, awkward, tmp_path)
    with interrupted.at(f"{output}/links"):
        run_recommendation(spark, csv_dir, output)
    offers = run_recommendation(spark, csv_dir, output)
    reused = [
        "lead_model",
        "sale_model",
        "features/past_sales",
        *[f"inputs/{name}" for name in INPUTS],
    ]
    assert {CommitLog(spark, f"{output}/{name}").count() for name in reused} == {1}
    assert_offers_match_saved_centres(spark, offers, awkward, output, tmp_path)


def test_ingest_rewrites_only_changed_inputs(spark, awkward, tmp_path, output):
    csv_dir = export_inputs_to_csv(spark, awkward, tmp_path)
    initial_count = ingest(spark, csv_dir, output)[1].rows.count()
    Path(csv_dir, "past_sales", "more.csv").write_text(
        f"row_seq,{','.join(SALES.headers.values())}\n-1,a,,,,5\n"
    )
    assert ingest(spark, csv_dir, output)[1].rows.count() == initial_count + 1
    assert [CommitLog(spark, f"{output}/inputs/{name}").count() for name in INPUTS] == [
        1,
        2,
        1,
    ]


@pytest.mark.parametrize("job", [run_propensity, run_recommendation])
def test_results_for_files_without_row_seq_are_independent_of_partitioning(
    spark, small, tmp_path, job
):
    for name, layout in INPUTS.items():
        df = (
            Tables(spark, small)
            .read(name)
            .select(*layout.cells)
            .toDF(*layout.headers.values())
        )
        write_csv(df, f"{tmp_path}/csv/{name}", rows_per_file=300)

    def run_job(min_partitions, max_partition_bytes):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        return job(session, f"{tmp_path}/csv", f"{tmp_path}/{min_partitions}").toArrow()

    assert_same_rows(
        *run_concurrently(
            spark, partial(run_job, 2, "128m"), partial(run_job, 12, "9k")
        )
    )
    for name in INPUTS:
        assert_same_rows(
            *[
                stored(spark, tmp_path / run_dir, f"inputs/{name}")
                for run_dir in ("2", "12")
            ]
        )


def test_saved_centroids_with_extra_numeric_columns_are_reusable_as_presets(
    spark, small, tmp_path, output
):
    tables = Tables(spark, small)
    extra_columns = [
        f"string(row_seq % {n + 2} * 70000) AS {name}"
        for n, name in enumerate(["Weight", "Cost", "Segment"])
    ]
    sales = tables.past_sales.selectExpr("*", *extra_columns)
    write_csv(
        sales.withColumnRenamed("customer_id", "Customer ID"),
        f"{tmp_path}/csv/past_sales",
    )
    for name in ("past_leads", "new_leads"):
        write_csv(tables.read(name), f"{tmp_path}/csv/{name}", LEADS)
        tables.read(name).write.parquet(f"{tmp_path}/{name}.parquet")
    offers = run_recommendation(spark, f"{tmp_path}/csv", output)
    assert offers.columns == [
        "customer_id",
        *SALES.features,
        "weight",
        "cost_value",
        "segment_value",
    ]

    sales.write.parquet(f"{tmp_path}/past_sales.parquet")
    for kind in ("lead", "sale"):
        stored(spark, output, f"{kind}_centres").write.parquet(
            f"{tmp_path}/{kind}_presets.parquet"
        )
    assert_same_rows(recommend(spark, str(tmp_path)), offers)


@pytest.mark.parametrize("job", [run_propensity, run_recommendation])
def test_header_only_files_produce_no_rows(spark, empty, tmp_path, output, job):
    assert (
        job(spark, export_inputs_to_csv(spark, empty, tmp_path), output).collect() == []
    )


@pytest.mark.alone
def test_cli_writes_plan_result(spark, awkward, output, capsys):
    cli.main(["segment_catalog", "--input", awkward, "--output", output])
    assert "sale_segment" in capsys.readouterr().out
    assert_same_rows(
        stored(spark, output, "result"),
        run_sql(awkward, get_plan_sql("segment_catalog")),
    )


@pytest.mark.alone
def test_cli_runs_csv_job(spark, small, tmp_path, output):
    csv_dir = export_inputs_to_csv(spark, small, tmp_path)
    cli.main(["load_sales", "--input", csv_dir, "--output", output, "--no-line-breaks"])
    assert_same_rows(
        stored(spark, output, "sales"), select(small, "FROM encoded_sales")
    )


@pytest.mark.alone
def test_cli_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.get_plans()) <= set(help_tokens)
