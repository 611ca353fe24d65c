import pytest

from eventide.__main__ import jobs, main


def test_every_job_is_reachable():
    names = set(jobs())
    assert {"group_count", "customer_timeline", "event_stream_app", "ingest_event_feed"} <= names
    assert not {"valid_stream", "read_log", "fresh_dir"} & names


def test_runs_a_job_and_writes_its_result(spark, data_dir, scratch_dir, capsys):
    assert main(["group_count", f"{data_dir}/sf0.001", "--out", f"{scratch_dir}/report"], spark=spark) == 0
    written = spark.read.parquet(f"{scratch_dir}/report")
    assert written.columns == ["event", "count"] and written.count() > 0
    assert main(["event_count", f"{data_dir}/sf0.001"], spark=spark) == 0
    assert "count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", f"{data_dir}/sf0.001"], spark=spark)
