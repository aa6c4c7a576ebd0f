"""The command-line runner."""

from eventlens.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "windowed_word_freq:" in out and "search_sessions:" in out
    assert "arrival_days" not in jobs()


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "result")
    assert main(["pair_tumbling_windows", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).columns == ["window_id", "window_start", "window_end", "n", "total", "min_v", "max_v"]
