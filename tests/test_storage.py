"""Readers and writers: typed text scans, strict records, the panel,
partitioned sales, named text tables, shapes and the feature collection."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from shopcast.plans.report import read_feature_collection, write_feature_collection
from shopcast.sources.panel import panel_series
from shopcast.sources.shapes import read_region_shapes


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_geojson_shapes_keep_both_geometry_kinds(spark):
    d = scratch()
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "01", "properties": {"name": "Alpha", "density": 1.5},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "id": "02", "properties": {"name": "Beta", "density": None},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ]}
    with open(os.path.join(d, "shapes.json"), "w") as f:
        json.dump(doc, f, indent=2)
    rows = sorted(read_region_shapes(spark, d).collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.geometry_type) for r in rows] == [("01", "Alpha", "Polygon"), ("02", "Beta", "MultiPolygon")]
    for r, feat in zip(rows, doc["features"]):
        assert json.loads(r.coordinates) == feat["geometry"]["coordinates"]


def test_feature_collection_is_one_valid_document(spark):
    out = os.path.join(scratch(), "fc")
    features = spark.createDataFrame(
        [("Alpha", 12, 100, 1, "Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]"),
         ("Beta", 0, 50, 0, "MultiPolygon", "[[[[2,2],[3,2],[3,3],[2,2]]]]"),
         ("Gamma", None, 5, 0, None, None)],
        "state string, served long, booked long, density_class int, geometry_type string, coordinates string",
    )
    campaigns = spark.createDataFrame([("A", 12, 150)], "campaign_name string, served long, booked long")
    totals = spark.createDataFrame([(12, 150, 12.5)], "served long, booked long, booked_per_served double")
    write_feature_collection(features, campaigns, totals, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == 3
    assert doc["features"][2]["geometry"] is None
    assert doc["features"][1]["geometry"]["coordinates"] == [[[[2, 2], [3, 2], [3, 3], [2, 2]]]]
    assert doc["campaigns"][0]["campaign_name"] == "A" and doc["totals"]["booked_per_served"] == 12.5
    back = sorted(map(tuple, read_feature_collection(spark, out).collect()))
    assert back == [("Alpha", 12, 100, "Polygon"), ("Beta", 0, 50, "MultiPolygon"), ("Gamma", None, 5, None)]


def test_event_store_json_groups(spark):
    from shopcast.sources.events import read_grouped_counts

    d = scratch()
    # Made-up event-store response with a NULL count and a repeated group.
    groups = [
        {"version": "v1", "timestamp": "2026-06-01T10:00:00.000Z",
         "event": {"campaignname": "A", "segment": "News", "age": "40.5", "gender": "Male", "advertiser": "X",
                   "rows": 417, "ip": "10.0.0.1"}},
        {"version": "v0", "timestamp": "2026-06-01T10:00:00.000Z",
         "event": {"campaignname": "A", "segment": None, "age": "n/a", "gender": None, "advertiser": "X",
                   "rows": None, "ip": "10.0.0.2"}},
    ]
    with open(os.path.join(d, "response.json"), "w") as f:
        json.dump(groups + groups[:1], f)
    rows = read_grouped_counts(spark, d).collect()
    assert len(rows) == 3 and sorted(r["rows"] or 0 for r in rows) == [0, 417, 417]
    assert rows[0].timestamp == dt.datetime(2026, 6, 1, 10, 0) and rows[0].campaignname == "A"


def test_panel_takes_decimal_text_only(spark):
    rows = [("A", "99999999999", "12d", "0x1p3", "1.5")]  # made up
    series = panel_series(spark.createDataFrame(rows, "state string, year string, order_quantity string, profit string, sale string"))
    assert tuple(series.first()) == ("A", "A", None, None, None, 1.5)
