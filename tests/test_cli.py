from holdfast.catalog import JOBS
from holdfast.cli import main
from tests.tables import published_path


def test_list_prints_every_job_with_summary(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, summary in lines if summary.endswith(".")] == list(JOBS)


def test_job_accepts_cli_options(spark, small_dir, out_dir, capsys):
    assert (
        main(
            [
                "business_report",
                small_dir,
                "--out",
                out_dir,
                "--question",
                "churn_by_contract",
            ]
        )
        == 0
    )
    assert "Month-to-month" in capsys.readouterr().out
    assert [path.name for path in published_path(spark, out_dir).iterdir()] == [
        "churn_by_contract.csv"
    ]


def test_sql_command_queries_store_tables(spark, odd_dir, out_dir):
    query = "SELECT count(*) FROM accounts JOIN churn_status USING (customer_id) WHERE customer_id LIKE 'TWIN%'"
    assert main(["sql", odd_dir, query, "--save", out_dir]) == 0
    assert spark.read.parquet(out_dir).collect() == [(25,)]
