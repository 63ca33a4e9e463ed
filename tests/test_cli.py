"""The command line runs the jobs and queries of the library."""

import os

from churnscope.__main__ import main
from tests.conftest import data


def test_show_a_query(spark, capsys):
    assert main(["show", "churn_rate_by_tenure", data("sf0.001")]) == 0
    assert "exit_rate" in capsys.readouterr().out


def test_clean_writes_the_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    assert main(["clean", data("sf0.001"), out]) == 0
    assert os.path.isdir(os.path.join(out, "customerinfo.parquet"))
