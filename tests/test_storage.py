"""Save modes of the table sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException


def _table(spark, n):
    return spark.range(n).selectExpr("id", "cast(id % 2 as string) as part")


def test_command_line_runner_stores_a_job_result(spark, small_dir):
    from staycost.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "annual_rate")
    main(["annual_rate", small_dir, out])
    assert spark.read.parquet(out).columns == ["avg_rate"]
    with pytest.raises(AnalysisException):
        main(["annual_rate", small_dir, out])          # the default mode refuses to overwrite
    main(["annual_rate", small_dir, out, "--mode", "append"])
    assert spark.read.parquet(out).count() == 2
