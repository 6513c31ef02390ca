"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from gastally.cli import main
from gastally.queries import catalog
from tests.builders import (
    make_constant_prices,
    invoice_file,
    quantity,
    make_settlement_file,
    write_table,
)
from tests.compare import to_sorted_tuples
from tests.saved_tables import get_output_options
from tests.test_reports import make_trading_fees

PURCHASE_ALLOCATION = {
    "gas_day": "2024-01-05",
    "location_id": "MILL",
    "preliminary_allocation": -100,
    "final_allocation": -620,
}


def test_audit_accepts_folder_site_tolerance_and_bill_options(
    inputs_from, store, tmp_path, capsys
):
    bill_dir = tmp_path / "accounts" / "1" / "bill"
    bill_dir.mkdir(parents=True)
    (bill_dir / "a.xml").write_text(
        make_settlement_file(0, "bill", quantity("2024-01-05", 15, 500, "0.03"))[
            "xml_text"
        ]
    )
    command = [
        "audit",
        "--check=settlement",
        "--schema=from_command_line",
        "--domestic-site=MILL",
        f"--input={inputs_from(dispatch=[PURCHASE_ALLOCATION], prices=make_constant_prices(30)).folder}",
        f"--invoice-folders={tmp_path / 'accounts'}",
        *get_output_options(store),
    ]
    main(command)
    assert "FLAGGED" in capsys.readouterr().out
    assert to_sorted_tuples(store.read("settlement_flags"), "invoice_file flag") == [
        ("a.xml", "Qty mismatch")
    ]
    assert to_sorted_tuples(
        store.spark.table("from_command_line.settlement_flags"), "flag"
    ) == [("Qty mismatch",)]

    main([*command, "--set=settlement_kwh=20", "--bill=1=a.xml"])
    assert "PASS" in capsys.readouterr().out
    assert store.read("settlement_flags").isEmpty()


def test_query_accepts_folder_tolerance_and_bill_options(spark, inputs_from, tmp_path):
    bill_dir = tmp_path / "accounts" / "1" / "bill"
    bill_dir.mkdir(parents=True)
    for file_name, day in (("a.xml", "2024-01-05"), ("b.xml", "2024-02-05")):
        (bill_dir / file_name).write_text(
            invoice_file(0, make_trading_fees(day))["xml_text"]
        )
    trades = [
        {"delivery_time": f"2024-0{month}-05", "quantity": -1_030_000}
        for month in (1, 2)
    ]
    command = [
        "query",
        "fee_compare",
        "--bill=1=b.xml",
        f"--invoice-folders={tmp_path / 'accounts'}",
    ]
    command.append(f"--input={inputs_from(trade_feed=trades).folder}")
    for tolerance_pct, expected_flag in ((2, "EXIT"), (5, "")):
        main(
            [
                *command,
                f"--set=fee_volume_pct={tolerance_pct}",
                f"--output={tmp_path}/{tolerance_pct}",
            ]
        )
        daily_df = spark.read.parquet(f"{tmp_path}/{tolerance_pct}")
        assert (
            daily_df.count(),
            to_sorted_tuples(daily_df.where("diff_pct IS NOT NULL"), "diff_pct flag"),
        ) == (29, [(3, expected_flag)])


def test_watch_processes_inbox_files(store, tmp_path):
    write_table(
        tmp_path / "inbox" / "january.parquet", "dispatch", [PURCHASE_ALLOCATION]
    )
    main(
        [
            "watch",
            "finals",
            f"--inbox={tmp_path / 'inbox'}",
            "--domestic-site=MILL",
            *get_output_options(store),
        ]
    )
    assert to_sorted_tuples(store.read("final_allocations"), "check_month status") == [
        ("2024-01", "COMPLETE")
    ]


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
    main(
        [
            "query",
            "spot_prices",
            f"--input={sample_dir}",
            f"--output={tmp_path / 'spot'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "spot")).columns == [
        "gas_day",
        "spot_eur_kwh",
    ]


@pytest.mark.parametrize(
    "setting", ["capacity=2", "capacity_pct=two", "capacity_pct=-1"]
)
def test_invalid_setting_is_reported_by_name(spark, tmp_path, capsys, setting):
    with pytest.raises(SystemExit, match="2"):
        main(["audit", f"--output={tmp_path}", f"--set={setting}"])
    assert setting.partition("=")[0] in capsys.readouterr().err
