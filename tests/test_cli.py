"""The command line runs refreshes, batch loads and reports."""

from __future__ import annotations

import os

from hiremart.__main__ import main
from hiremart.jobs.refresh import create_tenant, read_mart


def test_refresh_load_and_report_commands(spark, data_dir, tmp_path, capsys):
    source = os.path.join(data_dir, "sf0.001")
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    assert main(["refresh", source, dest, "--marts", "nps", "rejected_apls"]) == 0
    assert "Success" in capsys.readouterr().out
    assert read_mart(spark, dest, "nps").count() > 0
    assert main(["load-batches", source, dest, "--mart", "qualified_apls", "--batch-size", "100",
                 "--batches-per-wave", "1", "--max-waves", "1"]) == 0
    assert "stopped, rerun to continue" in capsys.readouterr().out
    assert main(["load-batches", source, dest, "--mart", "qualified_apls", "--batch-size", "100"]) == 0
    assert "complete" in capsys.readouterr().out
    out = str(tmp_path / "report")
    assert main(["report", "gender_funnel", source, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["refresh", str(tmp_path / "missing"), dest]) == 1
