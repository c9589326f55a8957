import pytest

from reachmill.llm.__main__ import JOBS, main


def test_cli_registers_all_jobs_and_does_not_overwrite_output(spark, sample, tmp_path):
    assert len(JOBS) == 13
    assert {
        "benchmark_like_sample",
        "quality_scores",
        "collapsed_repetitions",
    } < JOBS.keys()
    command = f"training_windows --tables {sample} --save {tmp_path}/windows".split()
    main(command)
    assert spark.read.parquet(f"{tmp_path}/windows").first().text.startswith("<turn>")
    with pytest.raises(Exception, match="already exists"):
        main(command)
