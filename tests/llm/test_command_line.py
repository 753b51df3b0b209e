import pytest

from holdfast.llm.__main__ import main
from tests.tables import scratch_entries


def test_job_writes_output_and_cleans_up_scratch_files(spark, small_dir, out_dir):
    scratch_before = scratch_entries(spark)
    main(["chat_texts", small_dir, out_dir])
    message_count = (
        spark.read.parquet(f"{small_dir}/conversations.parquet").distinct().count()
    )
    assert (
        sum(row.n_messages for row in spark.read.parquet(out_dir).collect())
        == message_count
    )
    assert scratch_entries(spark) == scratch_before


def test_missing_table_reports_error_and_help_lists_jobs(
    spark, tmp_path, out_dir, capsys
):
    for argv in (["file_licenses", str(tmp_path), out_dir], ["--help"]):
        with pytest.raises(SystemExit):
            main(argv)
    captured = capsys.readouterr()
    assert (
        "Table 'files' is missing" in captured.err and "near_duplicates" in captured.out
    )
