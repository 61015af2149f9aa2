"""The command line runs the daily jobs."""

from convolens.cli import main
from convolens.schema import TARGET_COLUMNS
from tests.logrows import log_frame
from tests.test_session_report import GOLDEN


def test_report_and_daily_load_from_the_command_line(spark, scratch):
    log_frame(spark, GOLDEN).write.parquet(f"{scratch}/logs")
    assert main(["report", "--logs", f"{scratch}/logs", "--run-date", "2024-01-15", "--out", f"{scratch}/rep"]) == 0
    assert spark.read.parquet(f"{scratch}/rep").count() == 5
    args = [
        "daily-load", "--logs", f"{scratch}/logs", "--run-date", "2024-01-15",
        "--target", "cli_target", "--target-location", f"{scratch}/target",
        "--ledger", "cli_ledger", "--ledger-location", f"{scratch}/ledger", "--exports", f"{scratch}/exports",
    ]
    assert main(args) == 0
    assert spark.table("cli_target").select(*TARGET_COLUMNS).count() == 5
    assert [r.state for r in spark.table("cli_ledger").collect()] == ["SUCCEEDED"]
