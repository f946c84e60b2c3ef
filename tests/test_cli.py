"""The command line lists every report with its one-line description."""

from __future__ import annotations

from newsfacets.__main__ import main
from newsfacets.plans.catalog import REPORTS


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(REPORTS)
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)


def test_run_writes_result_and_leaves_no_staged_tables(spark, sf001):
    import glob
    import tempfile

    from newsfacets.session import shared_dir

    stage_root = f"{shared_dir(spark)}/newsfacets/stage"
    before = set(glob.glob(f"{stage_root}/*/*"))
    out = tempfile.mkdtemp(prefix="cli-")
    # The running test session is reused by the command line's getOrCreate.
    assert main(["run", "cooccurrence_pairs", sf001, "--write", f"{out}/pairs"]) == 0
    assert spark.read.parquet(f"{out}/pairs").count() > 0
    assert set(glob.glob(f"{stage_root}/*/*")) == before
