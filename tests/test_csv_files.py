"""Tests for CSV files with headers and dealer uploads. The data is synthetic, some deliberately malformed."""

import itertools
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from forecourt.functions.csv_text import BYTE_ORDER_MARK
from forecourt.jobs.loading import import_lead_uploads, load_leads, load_sales
from forecourt.layout import LEADS, SALES
from forecourt.operators.encoding import encode, union_with_source
from forecourt.plans.audits import quarantine_bad_numbers
from forecourt.session import setting
from forecourt.sources import csv_files
from forecourt.sources.csv_files import (
    HeaderError,
    read_lead_csv,
    read_sale_csv,
    write_csv,
)
from forecourt.sources.stored import StoredTable
from tests.awkward import LEAD_HEADER, LEAD_LINE
from tests.support import assert_same_rows, read_table, sale, collect_sorted_tuples


def write_files(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "\x00", "#", "é", BYTE_ORDER_MARK]
    texts = [
        "".join(text) for n in (1, 2, 3) for text in itertools.product(chars, repeat=n)
    ]
    rows = [
        sale(seq, text, sale_ref=None, price=text)
        for seq, text in enumerate([*texts, "NA", "null"])
    ]
    sales = table("past_sales", rows)
    write_csv(sales, str(tmp_path / "sales"), SALES)
    assert_same_rows(read_sale_csv(spark, str(tmp_path / "sales")), sales)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_spreadsheet_exports_with_bom_and_crlf(spark, tmp_path, line_breaks):
    folder = write_files(
        tmp_path, a=f"{BYTE_ORDER_MARK}{LEAD_HEADER}\r\n{LEAD_LINE}\r\n\r\n"
    )
    leads = read_lead_csv(spark, folder, line_breaks)
    assert leads.columns == ["row_seq", *LEADS.cells]
    assert [
        (r.customer_id, r.family_income, r.vehicles_owned) for r in leads.collect()
    ] == [("1", "25,000 to 34,999", "1")]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_missing_row_seq_is_generated_in_file_order(spark, tmp_path, line_breaks):
    def make_csv(customer_ids):
        return "Customer ID,a,b,c\n" + "".join(
            f"{n},SO,sports,red\n" for n in customer_ids
        )

    folder = write_files(
        tmp_path,
        a=make_csv(range(5)),
        b=make_csv(range(5, 900)),
        c=make_csv(range(900, 1000)),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        rows = collect_sorted_tuples(
            read_sale_csv(spark, folder, line_breaks), "row_seq", "customer_id"
        )
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        assert (
            collect_sorted_tuples(
                read_sale_csv(spark, folder, line_breaks), "row_seq", "customer_id"
            )
            == rows
        )
    assert len({seq for seq, _ in rows}) == 1000
    assert [int(customer_id) for _, customer_id in rows] == list(range(1000))


def test_only_multiline_files_are_read_in_a_single_partition(spark, tmp_path):
    def make_csv(customer_id, sale_ref):
        return "row_seq,Customer ID,a,b,c\n" + "".join(
            f"{n},{customer_id},{sale_ref},,\n" for n in range(900)
        )

    folder = write_files(
        tmp_path,
        a=make_csv("a", '"x, ""y"""'),
        b=make_csv("b", '"x\ny"'),
        c=make_csv('5"', '"x\ry"'),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        sales = read_sale_csv(spark, folder).withColumn("task", spark_partition_id())
        counts = collect_sorted_tuples(
            sales.groupBy("sale_ref").agg(count("*"), count_distinct("task") > 1)
        )
    assert counts == [("x\ny", 900, False), ("x\ry", 900, False), ('x, "y"', 900, True)]


def test_load_leads_encodes_labels_and_replaces_na(spark, tmp_path, output):
    past_line = '7,NA,"Ada, B.", NA,yes,NA,,1,2,3,4,5,6,7,8,1e2, Female\t,married,3,Male,"Less than 25,000",x'
    new_line = (
        "7,007,NA,,No,1,1,1,1,1,1,1,1,1,1,1,NA,Single,1,Director,Greater than 100000,1"
    )
    header = f"row_seq,{LEAD_HEADER}\n"
    loaded = load_leads(
        spark,
        write_files(
            tmp_path, past_leads=header + past_line, new_leads=header + new_line
        ),
        output,
    )
    assert collect_sorted_tuples(loaded) == [
        (
            "new_leads",
            7,
            "007",
            "0",
            None,
            "01",
            *"1" * 11,
            "0",
            "001",
            "1",
            "01000",
            "10000",
            "1",
        ),
        ("past_leads", 7, "0", "Ada, B.", " NA", "10", "0", None, *"12345678", "1e2")
        + ("10", "0", "3", "01", "00000", "x"),
    ]


VALID_LEAD_CSV = f"{LEAD_HEADER}\n" + f"{LEAD_LINE}\n" * 3


def write_lead_files_per_core(spark, folder, **past_leads):
    """Write one valid file per core to each lead input, and add the given files to past_leads."""
    valid_files = {
        f"plain{n}": VALID_LEAD_CSV
        for n in range(spark.sparkContext.defaultParallelism)
    }
    write_files(folder / "past_leads", **valid_files, **past_leads)
    write_files(folder / "new_leads", **valid_files)
    return str(folder)


def discover_and_read_leads(spark, folder):
    leads_by_source = {
        name: read_lead_csv(spark, f"{folder}/{name}")
        for name in ("past_leads", "new_leads")
    }
    return encode(union_with_source(leads_by_source), LEADS)


@pytest.fixture
def search(monkeypatch):
    """Spy on the scan that detects multiline records."""
    spy = Mock(wraps=csv_files._files_with_open_lines)
    monkeypatch.setattr(csv_files, "_files_with_open_lines", spy)
    return spy


def test_small_lead_files_skip_multiline_scan_even_with_line_breaks(
    spark, tmp_path, output, search
):
    folder = write_lead_files_per_core(
        spark,
        tmp_path,
        breaks=VALID_LEAD_CSV.replace("Ada", '"two\nlines\r\n"'),
        spreadsheet=BYTE_ORDER_MARK + VALID_LEAD_CSV.replace("\n", "\r\n\r\n"),
        nulls=f"{LEAD_HEADER}\n{',' * 20}",
        header=LEAD_HEADER,
        empty="",
    )
    loaded = load_leads(spark, folder, output)
    search.assert_not_called()
    assert_same_rows(loaded, discover_and_read_leads(spark, folder))
    assert ("two\nlines\r\n",) in collect_sorted_tuples(loaded, "first_name")


@pytest.mark.parametrize(
    "line",
    [
        f"{LEAD_LINE}\r\n",
        " \n",
        f"{BYTE_ORDER_MARK}{LEAD_LINE}\n",
        f'{LEAD_LINE[:-1]}"1\n"\n',
    ],
    ids=["other line end", "white space", "byte-order mark", "break in the last cell"],
)
def test_small_and_large_file_readers_agree_on_edge_case_lines(
    spark, tmp_path, output, line
):
    folder = write_lead_files_per_core(spark, tmp_path, odd=VALID_LEAD_CSV + line)
    assert_same_rows(
        load_leads(spark, folder, output), discover_and_read_leads(spark, folder)
    )


def test_restarted_load_does_not_duplicate_rows(spark, tmp_path, output):
    cores = range(spark.sparkContext.defaultParallelism)
    for name, eol in (("past_leads", "\n"), ("new_leads", "\r\n")):
        write_files(
            tmp_path / name,
            **{f"a{n}": f"row_seq,{LEAD_HEADER}\n{n},{LEAD_LINE}{eol}" for n in cores},
        )
    loaded = collect_sorted_tuples(
        load_leads(spark, str(tmp_path), output), "source", "row_seq", "vehicles_owned"
    )
    assert loaded == [
        (name, n, "1") for name in ("new_leads", "past_leads") for n in cores
    ]


@pytest.mark.parametrize(
    "right, wrong", [("Age", "age"), ("Ada,", "")], ids=["header", "short line"]
)
def test_malformed_small_file_aborts_load(spark, tmp_path, output, right, wrong):
    folder = write_lead_files_per_core(
        spark, tmp_path, faulty=f"{LEAD_HEADER}\n{LEAD_LINE}\n".replace(right, wrong)
    )
    with pytest.raises(Py4JJavaError, match="faulty.csv"):
        load_leads(spark, folder, output)
    assert not StoredTable(spark, f"{output}/leads").exists()


@pytest.mark.parametrize(
    "end, stray", [("\n", "\r"), ("\r\n", "\r"), ("\r\n", "\n"), ("\r", "\n")]
)
def test_unquoted_line_break_in_small_file_aborts_load(
    spark, tmp_path, output, end, stray
):
    folder = write_lead_files_per_core(
        spark,
        tmp_path,
        faulty=VALID_LEAD_CSV.replace("\n", end).replace("Ada", f"A{stray}da"),
    )
    with pytest.raises(Py4JJavaError, match="faulty.csv"):
        load_leads(spark, folder, output)
    assert not StoredTable(spark, f"{output}/leads").exists()


@pytest.mark.parametrize("name", ["A\nda", "A\rda"])
def test_quoted_line_break_in_small_file_is_preserved(spark, tmp_path, output, name):
    folder = write_lead_files_per_core(
        spark, tmp_path, quoted=VALID_LEAD_CSV.replace("Ada", f'"{name}"')
    )
    assert (
        collect_sorted_tuples(load_leads(spark, folder, output), "first_name").count(
            (name,)
        )
        == 3
    )


def test_input_with_large_file_triggers_multiline_scan(
    spark, tmp_path, output, search, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", len(VALID_LEAD_CSV))
    folder = write_lead_files_per_core(
        spark, tmp_path, large=VALID_LEAD_CSV + LEAD_LINE
    )
    load_leads(spark, folder, output)
    search.assert_called_once_with(spark, f"{folder}/past_leads")


def test_numeric_sale_column_names_are_derived_from_headers(spark, tmp_path):
    folder = write_files(
        tmp_path,
        a='Customer ID,x,y,z,Price,"Engine, l.",Model,2,Cost\n1,2,3,4,5,6,7,8,9\n',
    )
    sales = read_sale_csv(spark, folder).drop("row_seq")
    assert sales.columns == [
        *SALES.cells,
        "engine_l",
        "number_3",
        "number_4",
        "cost_value",
    ]
    assert collect_sorted_tuples(sales) == [tuple("123456789")]


def test_invalid_first_header_fails_fast(spark, tmp_path, output):
    folder = write_files(
        tmp_path, past_leads="Customer ID,Age\n1,2\n", past_sales="Id,a,b,c\n1,2,3,4\n"
    )
    for load in (load_leads, load_sales):
        with pytest.raises(HeaderError):
            load(spark, folder, output)


@pytest.mark.parametrize(
    "text",
    [
        f"{LEAD_HEADER.replace('Age', 'age')}\n{LEAD_LINE}\n",
        f"{LEAD_HEADER.replace('Age,Gender', 'Gender,Age')}\n{LEAD_LINE}\n",
        f"{LEAD_HEADER},Extra\n{LEAD_LINE},1\n",
        f"{LEAD_HEADER}\n{LEAD_LINE[:-2]}\n",
    ],
    ids=["case", "order", "extra column", "short line"],
)
def test_malformed_file_among_valid_files_aborts_load(spark, tmp_path, output, text):
    valid_csv = f"{LEAD_HEADER}\n" + f"{LEAD_LINE}\n" * 5
    write_files(tmp_path / "past_leads", a=valid_csv, b=text, c=valid_csv)
    with pytest.raises((HeaderError, Py4JJavaError), match="b.csv"):
        load_leads(spark, write_files(tmp_path, new_leads=valid_csv), output)
    assert not StoredTable(spark, f"{output}/leads").exists()


def test_load_sales_is_idempotent(spark, tmp_path, output):
    folder = write_files(
        tmp_path, past_sales="row_seq,Customer ID,a,b,c,Price\n4,NA,,200S, red,1e3\n"
    )
    load_sales(spark, folder, output)
    assert collect_sorted_tuples(load_sales(spark, folder, output)) == [
        (4, "0", None, "100", "001000", "1e3")
    ]


def test_invalid_upload_lines_are_quarantined_with_a_reason(spark, table, output):
    bodies = {
        "a": f'{LEAD_HEADER}\n\n{LEAD_LINE}\n1,"open\n1,2\n',
        "b": "\nName\nAda\n",
        "c": "",
    }
    uploads = table(
        "lead_uploads",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    assert collect_sorted_tuples(
        import_lead_uploads(uploads, output), "file_name", "line_no"
    ) == [("a", 3)]
    rejected = (
        StoredTable(spark, f"{output}/lead_lines").read().filter("verdict = 'rejected'")
    )
    assert collect_sorted_tuples(
        rejected, "file_name", "line_no", "reason", "line"
    ) == [
        ("a", 4, "broken_quotes", '1,"open'),
        ("a", 5, "wrong_width", "1,2"),
        ("b", 2, "bad_header", "Name"),
        ("b", 3, "bad_header", "Ada"),
        ("c", 1, "empty", ""),
    ]


def test_quarantine_preserves_input_rows_and_flags_rejected_ones(
    spark, awkward, output
):
    violations = quarantine_bad_numbers(spark, awkward, output).filter(
        "source = 'new_sales'"
    )
    stored = StoredTable(spark, f"{output}/new_sales").read()
    assert_same_rows(stored.drop("verdict"), read_table(awkward, "new_sales"))
    assert set(
        collect_sorted_tuples(stored.filter("verdict = 'rejected'"), "row_seq")
    ) == set(collect_sorted_tuples(violations, "row_seq"))
