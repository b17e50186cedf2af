"""The nested report, flattened, equals the jobs it is built from."""

from __future__ import annotations

import glob
import json
import os


from marginlens.plans import analysis as A
from marginlens.plans.report import SECTIONS, report_pack


def _plain(rows):
    return [r.asDict(recursive=True) for r in rows]


def test_report_sections_match_their_jobs(spark, sf0001):
    doc = report_pack(spark, sf0001).collect()
    assert len(doc) == 1
    row = doc[0].asDict(recursive=True)
    assert list(row) == list(SECTIONS)
    assert row["weekly_summary"] == sorted(_plain(A.weekly_trend(spark, sf0001).collect()), key=lambda r: r["week_number"])
    assert row["margin_bridge"] == A.margin_bridge(spark, sf0001).first().asDict()
    top = _plain(A.top_overrides(spark, sf0001).collect())
    assert sorted(row["override_recommendations"], key=lambda r: r["rank"]) == sorted(top, key=lambda r: r["rank"])
    summary = A.override_summary(spark, sf0001).first().asDict()
    assert {k: row["override_summary"][k] for k in summary} == summary
    by_seg = {(r.segment if r.segment is not None else "null"): r.annual_gp_impact for r in A.override_impact_by_segment(spark, sf0001).collect()}
    assert row["override_summary"]["by_segment"] == by_seg
    assert len(row["scenarios"]) == 3
    checks = {r["check"] for r in row["data_integrity"]}
    assert "stale_prices" in checks
    meta = A.dataset_metadata(spark, sf0001).first().asDict()
    assert {k: row["metadata"][k] for k in meta} == meta


def test_report_is_valid_json_with_nulls_kept(spark, sf0001):
    report_pack(spark, sf0001)
    root = spark.conf.get("spark.checkpoint.dir")
    files = sorted(glob.glob(os.path.join(root, "report_pack-*", "report", "*.json")), key=os.path.getmtime)
    assert files
    text = open(files[-1]).read().strip()
    doc = json.loads(text)
    assert set(doc) == set(SECTIONS)
    assert "NaN" not in text
    # NULL fields are written as null, never dropped: every record keeps every key.
    seg_cols = set(A.segment_performance(spark, sf0001).columns)
    assert all(set(r) == seg_cols for r in doc["segment_performance"])
    lever_cols = set(A.most_eroded_customers(spark, sf0001).columns)
    assert all(set(r) == lever_cols for r in doc["lever_impact"]["customer_impact_top"])
