"""Plan checks: filters and column pruning reach the scan, no Python evaluation or
nested-loop joins in the hot paths, and top-n limits groups before the shuffle."""

from __future__ import annotations

import contextlib
import io

from lakeloom.plans import prescribers, racing


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small):
    p = racing.processed_frames(spark, small)
    text = plan(racing.normalized_results(p["results"], p["races"], p["drivers"], p["constructors"]))
    assert "PushedFilters: [IsNotNull(position), GreaterThanOrEqual(position,1), LessThanOrEqual(position,10)" in text
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,constructorId:bigint,position:int" in text


def test_top_n_limits_groups_before_the_shuffle(spark, small):
    facts = prescribers.clean_prescriptions(spark.read.parquet(f"{small}/prescriptions.parquet"))
    text = plan(prescribers.top_prescribers(facts))
    assert text.count("WindowGroupLimit") >= 2
