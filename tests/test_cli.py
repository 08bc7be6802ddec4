"""End-to-end CLI tests, from input files to reports."""

import inspect
import json
from pathlib import Path

import pytest

from tests import samples
from tests.comparing import collect_sorted_rows
from tests.spreadsheets import workbook
from tillstar.cli import main
from tillstar.registry import named_queries
from tillstar.storage.store import Store


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_list_prints_every_query_with_its_summary(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    for name, query_fn in named_queries().items():
        assert name in stdout and inspect.getdoc(query_fn).splitlines()[0] in stdout


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"| `{name}` |" not in readme] == []


def test_run_prints_query_result(spark, small_tables, capsys):
    main(["run", "cleaning_funnel", "--data", small_tables])
    assert "stock_adjustments" in capsys.readouterr().out


def test_run_accepts_only_options_supported_by_query(tmp_path, run):
    tables_dir = samples.write_tables(tmp_path, invoice_lines=[{}])
    customers_df = run(
        "run", "rfm_metrics", "--data", tables_dir, "--as-of", "2011-01-10"
    )
    assert collect_sorted_rows(customers_df, "recency_days") == [(7,)]
    with pytest.raises(SystemExit, match="no use for home"):
        run("run", "rfm_metrics", "--data", tables_dir, "--home", "Peru")


def test_user_errors_exit_with_message(spark, small_tables, tmp_path, target):
    with pytest.raises(SystemExit, match="tillstar sql: Nothing has been loaded"):
        main(["sql", "SELECT 1", "--warehouse", target])
    with pytest.raises(SystemExit, match="tillstar show: Nothing has been stored"):
        main(["show", "--target", target])
    with pytest.raises(SystemExit, match="already exists"):
        main(
            [
                "run",
                "cleaning_funnel",
                "--data",
                small_tables,
                "--output",
                str(tmp_path),
            ]
        )


def test_show_omits_superseded_history_rows(spark, tmp_path, run, target, capsys):
    for entry_id, description in enumerate(["MUG", "CUP"]):
        catalog_df = samples.make_df(
            spark,
            "product_catalog",
            [{"entry_id": entry_id, "description": description}],
        )
        catalog_df.write.parquet(str(tmp_path / description))
        main(["history", str(tmp_path / description), "--target", target])
    assert collect_sorted_rows(
        run("show", "product_history", "--target", target), "description"
    ) == [("CUP",)]
    main(["expired", "--target", target, "--days", "0"])
    assert capsys.readouterr().out == ""


def test_large_reversal_is_excluded_from_ranking_only_when_requested(
    tmp_path, run, target
):
    large_order = {"stockcode": "200", "quantity": 80_000}
    lines = [{}, large_order, large_order | {"invoiceno": "C1", "quantity": -80_000}]
    raw_path = f"{samples.write_tables(tmp_path / 'tables', invoice_lines=lines)}/invoice_lines.parquet"
    ranking_args = ("analyse", "pareto_top_products", "--warehouse", target)
    run("load", "lines", raw_path, "--warehouse", target)
    with pytest.raises(SystemExit, match="not been flagged"):
        run(*ranking_args, "--without-reversals")
    main(["flag", raw_path, "--warehouse", target])
    assert collect_sorted_rows(run(*ranking_args), "stock_code", "revenue") == [
        ("100", 2),
        ("200", 160_000),
    ]
    assert collect_sorted_rows(
        run(*ranking_args, "--without-reversals"), "stock_code", "revenue"
    ) == [("100", 2)]
    views_df = run(
        "publish", "--warehouse", target, "--database", "giant", "--adjusted"
    )
    assert ("vw_monthly_trend", 1, 160_002) in collect_sorted_rows(views_df)
    assert collect_sorted_rows(
        views_df.sparkSession.table("giant.adjusted_vw_monthly_trend"), "total_revenue"
    ) == [(2,)]


def test_stream_processes_available_data_and_stops(spark, tmp_path, run, capsys):
    landing_dir = str(tmp_path / "landing")
    target = str(tmp_path / "live")
    samples.make_df(spark, "oltp_transactions", [{}, {}]).write.parquet(landing_dir)
    main(["stream", "country_revenue", "--landing", landing_dir, "--target", target])
    assert collect_sorted_rows(
        run("show", "country_days", "--target", target), "total_revenue"
    ) == [(4,)]
    main(["show", "--target", target])
    assert json.loads(capsys.readouterr().out)["country_revenue_batch_id"] == 0


def test_stream_with_stale_checkpoint_exits_with_message(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store = Store(spark, str(tmp_path / "live"))
    samples.make_df(spark, "oltp_transactions", [{}]).write.parquet(landing_dir)
    store.state["fact_load_batch_id"] = 5
    store.commit()
    with pytest.raises(
        SystemExit, match="^tillstar stream: The saved progress .* is older"
    ):
        main(["stream", "fact_load", "--landing", landing_dir, "--target", store.root])
