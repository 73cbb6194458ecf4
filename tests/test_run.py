"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from pathlib import Path

from ledgerline.run import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("gold", "silver_transactions", "holders_as_of", "full_refresh", "stream_grant_state"):
        assert name in jobs


def test_runs_a_job_and_writes_it(spark, scratch, sf0001, capsys):
    out = Path(scratch) / "gold"
    main(["gold", "--data-dir", sf0001, "--out", str(out)])
    assert "written" in capsys.readouterr().out
    assert spark.read.parquet(str(out)).count() == available_jobs()["gold"](spark, sf0001).count()
