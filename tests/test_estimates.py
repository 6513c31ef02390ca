"""Test sketches against exact results, and trained models against held-out values or injected anomalies."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gastally import Tolerances
from gastally.operators import estimates
from gastally.queries import reports
from tests.brute_force.rows import index
from tests.builders import invoice_file, line, product_xml, quantity
from tests.compare import to_sorted_tuples

QUANTILES = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}


def assert_within_rank_error(row, sorted_deltas):
    def value_at_rank(rank):
        return float(sorted_deltas[min(max(rank, 1), len(sorted_deltas)) - 1])

    assert (row.site_days, row.below_threshold) == (
        len(sorted_deltas),
        sum(delta < 10 for delta in sorted_deltas),
    )
    for column, quantile in QUANTILES.items():
        assert (
            value_at_rank(math.floor((quantile - 0.005) * len(sorted_deltas)))
            <= row[column]
            <= value_at_rank(math.ceil((quantile + 0.005) * len(sorted_deltas)))
        )


def test_quantiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    daily_df = spark.range(200_000).selectExpr(
        "'MILL' AS location_id",
        "true AS has_final",
        "0 AS prelim_kwh",
        "id * id AS final_kwh",
    )
    assert_within_rank_error(
        estimates.estimate_delta_quantiles(daily_df, Tolerances()).first(),
        [n * n for n in range(200_000)],
    )


def test_approx_distinct_count_deduplicates_contracts_across_months(spark):
    dispatch_df = spark.range(400_000).selectExpr(
        "'ZTPH' AS location_id",
        "id % 100 AS account_id",
        "string(id % 200000 DIV 100) AS contract_id",
        "add_months(DATE '2024-01-01', id DIV 200000) AS gas_day",
    )
    counts = [
        row.contracts
        for row in estimates.estimate_active_contracts(dispatch_df).collect()
    ]
    assert counts == pytest.approx([200_000] * 3, rel=0.05)


def test_held_out_finals_are_estimated_from_most_specific_available_basis(spark):
    def make_daily_rows(account_id, site, slope, training_days):
        return [
            (
                account_id,
                site,
                date(2024, 1, day + 1),
                -100.0 * (day + 1),
                slope,
                day < training_days,
            )
            for day in range(training_days + 1)
        ]

    rows = (
        make_daily_rows(1, "MILL", 1.25, 10)
        + make_daily_rows(2, "MILL", 1.25, 9)
        + make_daily_rows(2, "KILN", 1.0, 0)
    )
    source_df = spark.createDataFrame(
        rows,
        ["account_id", "location_id", "gas_day", "prelim_kwh", "factor", "has_final"],
    )
    allocations_df = source_df.withColumn(
        "final_kwh",
        F.when(source_df.has_final, source_df.prelim_kwh * source_df.factor),
    )
    assert to_sorted_tuples(
        estimates.estimate_pending_finals(allocations_df),
        "basis training_days estimated_final_kwh",
    ) == [
        ("account", 10, -1375),
        ("none", 0, -100),
        ("site", 19, -1250),
    ]


def test_injected_anomalies_rank_first_without_false_positives(spark, inputs_from):
    rng = random.Random(4)

    def make_quantity(kwh, price=0.03, factor=1):
        return quantity(
            "2024-01-01", f"{kwh * price * factor:.2f}", f"{kwh:.3f}", price
        )

    def make_bill(account_id, baseline_kwh, *anomalous_lines):
        normal_quantities = [
            make_quantity(baseline_kwh * rng.uniform(0.7, 1.4)) for _ in range(60)
        ]
        return invoice_file(
            account_id,
            product_xml(
                "Metering", *anomalous_lines, line(*normal_quantities, name="Meter")
            ),
            account_id=account_id,
        )

    files = [
        make_bill(1, 1_000, line(make_quantity(1_000_000, factor=0.98), name="Meter")),
        make_bill(
            2, 1_000_000, line(make_quantity(1_000_000, price=0.036), name="Meter")
        ),
        make_bill(3, 30_000, line(make_quantity(30_000, factor=1.5), name="Meter")),
        make_bill(4, 30_000, line(make_quantity(30_000), name="Handling")),
        make_bill(5, 1_000_000),
    ]
    scores_df = reports.charge_anomaly_scores(
        spark, inputs_from(invoice_files=files).folder
    )
    assert scores_df.count() == 304
    assert to_sorted_tuples(
        scores_df.where("is_unusual"), "account_id line_ord anomaly_rank reason"
    ) == [
        (1, 1, 1, "quantity"),
        (2, 1, 1, "price"),
        (3, 1, 1, "formula"),
        (4, 1, 1, "rare kind"),
    ]
