from types import SimpleNamespace

import pytest

from tests.support import rows
from wickline.cli import main
from wickline.registry import QUERIES
from wickline.session import get_shared_dir


def test_passes_options_to_query_and_writes_result(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--as-of", "2030-01-01", "--error-hours", "1e6", "--output", output_path]
    assert main(["source_freshness", "--data", tiny_dir, *options]) == 0
    assert rows(spark.read.parquet(output_path), "status") == [("warn",), ("warn",)]


@pytest.mark.parametrize(
    ("command", "error", "shown"),
    [
        (
            ["source_freshness", "--as-of", "2030-01-01", "--must-pass"],
            "StaleSources",
            "error",
        ),
        (["quality_report", "--must-pass"], "FailedChecks", "rows_checked"),
        (["monitor"], "StaleSources", "age_seconds"),
    ],
)
def test_failing_command_prints_report(
    spark, awkward_dir, capsys, command, error, shown
):
    assert main([*command, "--data", awkward_dir]) == 1
    captured = capsys.readouterr()
    assert error in captured.err
    assert shown in captured.out


def test_obsolete_directories_are_listed_but_not_deleted(spark, warehouse, capsys):
    for _ in range(3):
        warehouse.table("numbers").replace(spark.range(1))
    assert main(["obsolete", "--target", warehouse.root]) == 0
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert "/numbers/00000001-" in obsolete_path
    assert warehouse.table("numbers").read(as_of=1).count() == 1


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work"}
    )
    assert get_shared_dir(configured_session) == "hdfs:/work"
