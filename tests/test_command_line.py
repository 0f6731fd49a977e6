"""The command line fails when a gate does."""

import pytest

from cancellens.__main__ import fail_on_errors


def test_errors_and_blocked_stages_fail_the_run(spark):
    fail_on_errors(spark.createDataFrame([("a", "pass"), ("b", "warn")], "source string, status string"))
    for status in ("error", "blocked"):
        with pytest.raises(SystemExit):
            fail_on_errors(spark.createDataFrame([("a", "pass"), ("b", status)], "source string, status string"))
