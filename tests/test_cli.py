from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from starwright.cli import main
from starwright.plans import retail, retail_basic
from starwright.plans.runs import refresh
from starwright.plans.sales_tables import DIM_PRODUCTS, NAMESPACE
from starwright.warehouse.namespace import Warehouse
from tests.building import (
    FIRST_LOAD,
    create_df,
    make_order_line,
    product,
    make_shop_tables,
)
from tests.comparing import collect_sorted


def test_load_query_and_list_unused_paths(spark, root, sources_of, capsys):
    def run_cli(*args: str) -> str:
        assert main([*args, "--root", root], spark) == 0
        return capsys.readouterr().out

    source_args = (
        "--sources",
        sources_of(**make_shop_tables()).folder,
        "--extract",
        "2",
    )
    assert (
        run_cli("update", *source_args, "--star", "sales", "--load-time", "2026-01-01")
        == "Periods rebuilt in sales: 1\n"
    )
    assert [Path(path).name for path in run_cli("unused").split()] == [
        "0000000001.json"
    ] * 5
    assert json.loads(
        run_cli("refresh", *source_args, "--star", "sales", "--prune")
    ) == {
        "sales": {
            "Dim_Products": 1,
            "Dim_SalesTerritory": 2,
            "Dim_Date": 1,
            "Fact_Sales": 1,
        }
    }
    assert "|2026-01-01 00:00:00|" in run_cli(
        "sql", "SELECT etl_load_time FROM sales_Fact_Sales"
    )
    assert "|8 " in run_cli(
        "sql", "SELECT count(*) FROM sales_ETL_Status WHERE status = 'Completed'"
    )
    assert not any(Path(path).is_dir() for path in run_cli("unused").split())

    updated_sources = sources_of(
        **make_shop_tables(
            products=[product(1, product_name="Renamed")],
            order_lines=[make_order_line(1, line_total="2")],
        )
    )
    run_cli(
        "refresh",
        "--sources",
        updated_sources.folder,
        "--extract",
        "2",
        "--star",
        "sales",
    )
    unused_paths = [Path(path) for path in run_cli("unused").split()]
    assert sorted(path.parents[1].name for path in unused_paths if path.is_dir()) == [
        "Dim_Products",
        "Fact_Sales",
    ]
    for path in unused_paths:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    amounts_sql = "SELECT total_amount FROM sales_Fact_Sales JOIN sales_Dim_Products USING (skey_product)"
    assert "|2.0000 " in run_cli("sql", amounts_sql)
    assert Path(run_cli("export-sales", *source_args).strip()).name == "year=2024"


@pytest.mark.parametrize("command", ["refresh", "update"])
def test_rejected_load_returns_nonzero_exit_code(
    spark, root, sources_of, capsys, command
):
    folder = sources_of(
        **make_shop_tables(products=[product(1, product_size="enormous")])
    ).folder
    args = [
        command,
        "--root",
        root,
        "--sources",
        folder,
        "--extract",
        "2",
        "--star",
        "sales",
    ]
    assert main([*args, "--enforce-text-limits"], spark) == 1
    assert "text too long in size" in capsys.readouterr().err
    assert Warehouse(spark, root, NAMESPACE).read(DIM_PRODUCTS).isEmpty()


def test_erasure_clears_text_but_keeps_keys_and_facts(
    spark, root, tmp_path, sources_of, capsys
):
    # These customer records are synthetic.
    customers = [
        {
            "customer_id": customer_id,
            "territory_id": 1,
            "email": f"{customer_id}@example.org",
        }
        for customer_id in (1, 2)
    ]
    refresh(
        [retail_basic.STAR, retail.STAR],
        sources_of(**make_shop_tables(store_customers=customers)),
        root,
        FIRST_LOAD,
    )
    warehouse = Warehouse(spark, root, retail.NAMESPACE)
    fact_version = warehouse.table(retail.FACT_REPORTS).version
    create_df(spark, "customer_id bigint", (1,), (1,), (404,), (None,)).write.parquet(
        str(tmp_path / "ids")
    )

    def run_erase() -> dict:
        assert (
            main(["erase", "--root", root, "--customers", str(tmp_path / "ids")], spark)
            == 0
        )
        return json.loads(capsys.readouterr().out)

    result = run_erase()
    assert result["erased"] == {"retail_basic": 1, "retail": 1}
    for path in map(Path, result["superseded_paths"]):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert run_erase() == {
        "erased": {"retail_basic": 0, "retail": 0},
        "superseded_paths": [],
    }
    files = [str(path) for path in Path(root).glob("*/Dim_Customer/**/*.parquet")]
    assert (
        collect_sorted(spark.read.parquet(*files), "email")
        == [(None,)] * 2 + [("2@example.org",)] * 2
    )
    assert collect_sorted(
        warehouse.read(retail.DIM_CUSTOMER), "skey_customer", "customer_id"
    ) == [(1, 1), (2, 2)]
    assert warehouse.table(retail.FACT_REPORTS).version == fact_version


def test_check_writes_findings_and_reports_counts(spark, root, sources_of, capsys):
    folder = sources_of(
        **make_shop_tables(
            order_lines=[
                make_order_line(1, 404),
                make_order_line(1, 404, discount=None),
            ]
        )
    ).folder
    assert (
        main(
            ["check", "--sources", folder, "--extract", "2", "--findings", root], spark
        )
        == 0
    )
    counts = json.loads(capsys.readouterr().out)
    assert {name: count for name, count in counts.items() if count} == {
        "columns_with_nulls": 1,
        "orphaned_ids": 1,
    }
    assert collect_sorted(spark.read.parquet(f"{root}/orphaned_ids")) == [
        ("order_lines", "product_id", 404, 2)
    ]
