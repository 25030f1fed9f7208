"""The command-line runner lists the jobs and runs one."""

from editflow.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "feed_to_report" in listed and "top_pages" in listed and listed == sorted(jobs())


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "share")
    assert main(["bot_share", sf0001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_count == row.bot_count + row.human_count
