import os

from recordflow.__main__ import main


def test_cli_runs_a_job_and_writes_parquet(spark, data_root, tmp_out):
    out = os.path.join(tmp_out, "means")
    main(["ratings.mean_rating_per_movie_with_title", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


def test_cli_writes_text(spark, data_root, tmp_out):
    out = os.path.join(tmp_out, "lines")
    main(["customers.export_customers_delimited", os.path.join(data_root, "sf0.001"), out, "--format", "text"])
    assert spark.read.text(out).count() > 0
