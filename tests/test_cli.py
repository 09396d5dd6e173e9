import os

from registerlake.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "build_canton_statistics" in out and "full_rebuild" in out
    assert set(out) == set(job_names())


def test_runs_a_job_into_a_new_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "result")
    assert main(["active_company_count", "--data", os.path.join(data_root, "sf0.001"), "--out", out,
                 "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).first().active_companies > 0
