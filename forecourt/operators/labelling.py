"""Join leads to sales to identify conversions and build training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, spark_partition_id

from forecourt.functions.cells import all_finite, customer_id
from forecourt.layout import LEADS, SALES, Layout
from forecourt.operators.encoding import (
    unpack_cells,
    pack_cells,
    encode,
    encode_labels,
    replace_na,
    to_features,
)
from forecourt.operators.skew import SaltGrid, HotKeys, salted_join


def sale_counts(sales: DataFrame) -> DataFrame:
    """Count each buyer's sales as ``sale_rows``, including invalid sales."""
    buyers = sales.select(customer_id()).filter("customer_id IS NOT NULL")
    return buyers.groupBy("customer_id").agg(count("*").alias("sale_rows"))


def with_sale_count(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the customer's sale count to each row, defaulting to 0.

    Sales are aggregated before the join, so a fleet buyer joins as a single row.
    """
    df = df.withColumn("customer_id", customer_id())
    joined = salted_join(
        df, sale_counts(sales), ["customer_id"], "left", spread_left="row_seq"
    )
    return joined.fillna({"sale_rows": 0})


def with_bought_flag(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the ``bought`` flag. Expects one row per customer, so the join has no hot keys."""
    joined = customers.join(sale_counts(sales), "customer_id", "left")
    return joined.withColumn("bought", col("sale_rows").isNotNull()).drop("sale_rows")


def _find_salt_grid(leads: DataFrame, sales: DataFrame) -> SaltGrid:
    return SaltGrid.find(
        leads.select(customer_id()), sales.select(customer_id()), "customer_id"
    )


def _join_leads_to_sales(
    leads: DataFrame, sales: DataFrame, salt_grid: SaltGrid | None = None
) -> DataFrame:
    return salted_join(
        leads.withColumnRenamed("row_seq", "lead_seq").filter(
            "customer_id IS NOT NULL"
        ),
        sales.withColumnRenamed("row_seq", "sale_seq").filter(
            "customer_id IS NOT NULL"
        ),
        ["customer_id"],
        spread_left="lead_seq",
        spread_right="sale_seq",
        hot=salt_grid,
    )


def join_leads_sales(
    leads: DataFrame, sales: DataFrame, layout: Layout = SALES
) -> DataFrame:
    """Join leads to sales on customer ID, returning one encoded row per matching pair.

    Lead columns are packed into one string for the shuffle and unpacked for each pair. Packing is
    skipped for high fan-out joins, where unpacking costs more than it saves.
    """
    leads = leads.filter("customer_id <> ''")
    sales = sales.filter("customer_id <> ''")
    salt_grid = _find_salt_grid(leads, sales)
    encoded_sales = encode(sales, layout)
    if salt_grid.multiplies:
        pairs = _join_leads_to_sales(encode(leads, LEADS), encoded_sales, salt_grid)
    else:
        # Replace NA after the join to keep the scan's generated method small enough to compile.
        encoded_leads = encode_labels(leads, LEADS).withColumn(
            "customer_id", customer_id()
        )
        payload_cols = LEADS.cells[1:]
        packed_pairs = _join_leads_to_sales(
            pack_cells(encoded_leads, payload_cols), encoded_sales, salt_grid
        )
        pairs = replace_na(unpack_cells(packed_pairs, payload_cols), LEADS)
    return pairs.select("lead_seq", "sale_seq", *LEADS.cells, *layout.cells[1:])


def converted_leads(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the encoded leads that converted, with one row per lead and matching sale."""
    pairs = _join_leads_to_sales(
        encode(leads, LEADS), sales.select("row_seq", customer_id())
    )
    return pairs.select("lead_seq", "sale_seq", *LEADS.cells)


def _unconverted_leads(
    leads: DataFrame, sales: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Anti-join leads against buyers and deduplicate them, shuffling each lead only once.

    Leads are partitioned by ID for both the join and the aggregation, or by all columns for hot keys.
    """

    def anti_join_and_deduplicate(df: DataFrame, buyers: DataFrame) -> DataFrame:
        unmatched = df.join(buyers, "customer_id", "left_anti")
        deduplicated = unmatched.groupBy(*LEADS.cells).agg(
            F.min("row_seq").alias("lead_seq")
        )
        return deduplicated.select("lead_seq", *LEADS.cells)

    encoded = encode(leads, LEADS)
    buyers = sale_counts(sales).select("customer_id")
    if not hot_keys:
        return anti_join_and_deduplicate(encoded, buyers)
    # The number of hot keys is bounded, so their buyers are safe to broadcast.
    is_hot = hot_keys.ways_column() > 1
    hot_key_leads = anti_join_and_deduplicate(
        encoded.filter(is_hot), broadcast(buyers.filter(is_hot))
    )
    return anti_join_and_deduplicate(encoded.filter(~is_hot), buyers).union(
        hot_key_leads
    )


def unconverted_leads(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return deduplicated encoded leads with no sale, keeping the lowest ``row_seq`` of each."""
    return _unconverted_leads(
        leads, sales, HotKeys.find(leads.select(customer_id()), "customer_id")
    )


def training_set(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Build examples from valid leads: label 1 per lead-sale pair, 0 per distinct unconverted lead.

    Key counts are computed once for both classes, and leads are parsed before the join fans them out.
    """
    salt_grid = _find_salt_grid(leads, sales)
    positives = _join_leads_to_sales(
        to_features(leads, LEADS), sales.select("row_seq", customer_id()), salt_grid
    )
    negatives = to_features(
        _unconverted_leads(leads, sales, salt_grid.left), LEADS.encoded(), ["lead_seq"]
    )
    examples = positives.unionByName(negatives, allowMissingColumns=True)
    label = col("sale_seq").isNotNull().cast("double").alias("label")
    return examples.select(
        "lead_seq", "sale_seq", "customer_id", label, *LEADS.features
    )


def weighted_examples(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a deduplicated ``training_set`` with each example's row count as its ``weight``.

    Models are trained on this form because it never has more rows than there are leads, whereas the
    training set repeats a fleet buyer's lead for every sale.
    """
    deduplicated = (
        with_sale_count(encode(leads, LEADS), sales)
        .groupBy(*LEADS.cells, "sale_rows")
        .agg(F.min("row_seq").alias("lead_seq"), count("*").alias("copies"))
        .selectExpr(
            "*",
            "double(sale_rows > 0) AS label",
            "greatest(copies * sale_rows, 1) AS weight",
        )
    )
    return to_features(deduplicated, LEADS.encoded(), ["lead_seq", "label", "weight"])


def weighted_buyers(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the features of valid converted leads, with their sale count as ``weight``."""
    buyers = with_sale_count(leads, sales).filter("sale_rows > 0")
    return to_features(
        buyers.withColumnRenamed("sale_rows", "weight"), LEADS, ["row_seq", "weight"]
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows that have a customer ID, a scorer and a finite score."""
    valid_scores = scores.filter("customer_id <> '' AND scorer <> ''").filter(
        all_finite(["score"])
    )
    return valid_scores.select(customer_id(), "scorer", expr("score + 0D AS score"))


def label_scores(
    scores: DataFrame, sales: DataFrame, customer_details: DataFrame | None = None
) -> DataFrame:
    """Return valid scores with ``label`` set to 1 if the customer has a sale, otherwise 0.

    ``customer_details`` must have at most one row per customer. Its columns are added in the same join.
    """
    customers = sale_counts(sales)
    if customer_details is not None:
        customers = customers.join(customer_details, "customer_id", "full")
    # Scores have no unique key, so salt by partition ID to distribute exact duplicates.
    partition_id = spark_partition_id()
    joined = salted_join(
        filter_valid_scores(scores),
        customers,
        ["customer_id"],
        "left",
        spread_left=partition_id,
    )
    return joined.withColumn("label", col("sale_rows").isNotNull().cast("double")).drop(
        "sale_rows"
    )
