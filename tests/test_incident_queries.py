"""Spark jobs over the incident history against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_frames_match, data_dir, duck
from roadplan.plans import incidents as jobs
from roadplan.plans import reference_sql as ref

CASES = [
    ("clean_events", ref.CLEAN_EVENTS_SQL, ["row_key"]),
    ("quarantine", ref.QUARANTINE_SQL, None),
    ("ingest_report", ref.INGEST_REPORT_SQL, None),
    ("time_features", ref.TIME_FEATURES_SQL, ["row_key"]),
    ("event_span", ref.EVENT_SPAN_SQL, ["row_key"]),
    ("exposure", ref.EXPOSURE_SQL, ["row_key"]),
    ("concurrency", ref.CONCURRENCY_SQL, ["row_key"]),
    ("nearby_event_pairs", ref.NEARBY_EVENT_PAIRS_SQL, ["earlier_key", "later_key"]),
    ("feature_frame", ref.FEATURE_FRAME_SQL, ["row_key"]),
    ("synthetic_signal", ref.SYNTHETIC_SIGNAL_SQL, ["row_key"]),
    ("synthetic_target", ref.SYNTHETIC_TARGET_SQL, ["row_key"]),
    ("duration_target", ref.DURATION_TARGET_SQL, ["row_key"]),
    ("duration_class_counts", ref.DURATION_CLASS_COUNTS_SQL, ["duration_class"]),
    ("duration_summary", ref.DURATION_SUMMARY_SQL, None),
    ("time_split", ref.TIME_SPLIT_SQL, ["row_key"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key):
    d = data_dir(folder)
    actual = getattr(jobs, name)(spark, d).toPandas()
    expected = duck(d).execute(sql).df()
    assert_frames_match(actual, expected, key)
