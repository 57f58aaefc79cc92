from fleetscope.cli import main
from tests.conftest import data_dir


def test_runs_a_job(spark, capsys):
    assert main(["cpu_rollup", data_dir("sf0.001"), "--show", "3", "--master", spark.sparkContext.master]) == 0
    assert "cpu_count" in capsys.readouterr().out
