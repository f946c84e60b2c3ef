"""Text steps in the caller's order, and feedback files of differing width."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsfacets.functions.text import apply_steps
from newsfacets.plans import jobs
from newsfacets.plans.text_reports import HEADLINE_CHAINS


def test_steps_run_in_the_given_order(spark):
    rows = spark.createDataFrame([("Up 3.5%  \u2013 NOW!",), ("",), (None,)], "text string")
    got = rows.select(*[apply_steps(F.col("text"), steps).alias(name) for name, steps in HEADLINE_CHAINS.items()]).collect()
    assert tuple(got[0]) == ("up 35 percent \u2013 now", "up 35 \u2013 now", "Up 3.5%  \u2013 NOW!")
    assert tuple(got[1]) == ("", "", "") and tuple(got[2]) == (None, None, None)


def test_files_of_differing_width(spark, tmp_path):
    (tmp_path / "Facebook_Economy.csv").write_text("IDLink,TS1,TS2,TS3,TS4,TS5,TS6\n7,1,5,-1,-1,86,86\n8,1,2,3,4,5,\n")
    (tmp_path / "LinkedIn_Some_Topic.csv").write_text("IDLink,TS1,TS2,TS3\n7,3,3,-1\n,,1,1\n")
    got = jobs.feedback_any_width_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    rows = {(r.Platform, r.Topic, r.IDLink): (r.n_slices, r.hour_mean, r.span_mean) for r in got}
    assert rows == {("Facebook", "Economy", 7): (6, 2.0, pytest.approx(29.666667)), ("Facebook", "Economy", 8): (6, 2.0, None),
                    ("LinkedIn", "Some_Topic", 7): (3, 2.0, 2.0), ("LinkedIn", "Some_Topic", None): (3, None, None)}


def test_unexpected_heading_is_refused(spark, tmp_path):
    (tmp_path / "Facebook_Economy.csv").write_text("IDLink,TS2,TS1\n7,1,5\n")
    with pytest.raises(Exception, match="Unexpected heading"):
        jobs.feedback_any_width_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
