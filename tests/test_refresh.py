"""Tests for publishing saved audit tables to the catalog, saving workpapers, and per-check site selection."""

import pytest

from gastally import (
    AuditConfig,
    AuditInputError,
    Sites,
    Store,
    UnknownBillError,
    save_workpapers,
)
from gastally.operators import dispatch
from gastally.sinks.store import RESULT_TABLES
from tests.builders import make_constant_prices, quantity, make_settlement_file
from tests.compare import to_sorted_tuples

PURCHASE_QUANTITY = quantity("2024-01-05", 15, 500, "0.03")
SITES = [{"site_code": "MILL"}, {"site_code": "KILN"}]


def make_allocation(account_id, final_allocation, site="MILL"):
    return {
        "account_id": account_id,
        "gas_day": "2024-01-05",
        "location_id": site,
        "preliminary_allocation": -300,
        "final_allocation": final_allocation,
    }


def test_published_table_reflects_later_writes_and_rejects_name_conflicts(
    spark, tmp_path
):
    def make_flags_df(*rows):
        return spark.createDataFrame(
            rows, "invoice_id long, account_id long, check_month string, gas_day date"
        )

    table = Store(spark, tmp_path / "a folder", schema="published").table("fee_flags")
    table.replace(make_flags_df())
    assert spark.table("published.fee_flags").isEmpty()
    table.replace(make_flags_df((1, 1, "2024-01", None), (2, 500, "2024-02", None)))
    assert to_sorted_tuples(
        spark.table("published.fee_flags"), "invoice_id check_month"
    ) == [(1, "2024-01"), (2, "2024-02")]
    extra_column_df = make_flags_df((3, 1, "2024-03", None)).selectExpr(
        "*", "'late' AS note"
    )
    table.replace(extra_column_df, extra_column_df.select("account_id"))
    assert to_sorted_tuples(
        spark.sql("FROM published.fee_flags"), "invoice_id note"
    ) == [(2, None), (3, "late")]

    with pytest.raises(AuditInputError, match="published.fee_flags exists"):
        Store(spark, tmp_path / "other", schema="published").table("fee_flags").replace(
            make_flags_df()
        )
    with pytest.raises(AuditInputError, match="plain schema name"):
        Store(spark, tmp_path, schema="a; b")


def test_workpapers_overwrite_selected_bill_sheets_and_use_settlement_sites(
    inputs_from, store
):
    bills = [
        make_settlement_file(
            invoice_id, "bill", PURCHASE_QUANTITY, file_name=f"{invoice_id}.xml"
        )
        for invoice_id in (1, 2)
    ]
    allocations = [make_allocation(1, -800), make_allocation(1, -400, "KILN")]
    inputs = inputs_from(
        invoice_files=bills,
        dispatch=allocations,
        prices=make_constant_prices(30),
        sites=SITES,
    )
    totals_df = save_workpapers(inputs, store, {1: "2.xml"})
    assert to_sorted_tuples(
        totals_df.where("saved_rows > 0"),
        "invoice_id sheet saved_rows flagged_rows control_total",
    ) == [
        (2, "settlement_compare", 31, 0, 100),
        (2, "settlement_daily", 1, 0, 15),
        (2, "settlement_flags", 1, 1, 3),
    ]
    totals_df = save_workpapers(
        inputs, store, {1: "2.xml"}, AuditConfig(sites=Sites(settlement_sites="MILL"))
    )
    assert to_sorted_tuples(
        totals_df.where("saved_rows > 0"), "saved_rows control_total"
    ) == [(1, 15), (31, 0)]
    assert not any(store.table(name).exists() for name in RESULT_TABLES)
    with pytest.raises(UnknownBillError):
        save_workpapers(inputs, store, {1: "3.xml"})


def test_settlement_and_energy_sites_are_configured_independently(steps_from):
    config = AuditConfig(
        sites=Sites(settlement_sites=["MILL"], energy_sites=["KILN", "FORGE"])
    )
    steps = steps_from(
        config,
        dispatch=[make_allocation(1, -1, site) for site in ("MILL", "KILN", "FORGE")],
        sites=SITES,
    )
    assert to_sorted_tuples(steps.site_totals, "location_id") == [("MILL",)]
    assert to_sorted_tuples(steps.daily_flows, "domestic_kwh exit_ic_kwh") == [
        (-600, -300)
    ]


def test_settlement_site_exclusion_patterns_do_not_affect_energy(steps_from):
    site_codes = ("MILL", "SAWMILL", "MILLER", "sawmill", "KILN1", "KILN12")
    steps = steps_from(
        AuditConfig(sites=Sites(settlement_omits="%MILL,KILN_")),
        dispatch=[make_allocation(1, -1, code) for code in site_codes],
        sites=[{"site_code": code} for code in site_codes],
    )
    assert to_sorted_tuples(steps.site_totals, "location_id") == [
        ("KILN12",),
        ("MILLER",),
        ("sawmill",),
    ]
    assert to_sorted_tuples(steps.daily_flows, "domestic_kwh") == [(-1800,)]
