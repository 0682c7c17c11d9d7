"""A hand-sized set of source tables with known answers (made up for the tests)."""

import datetime as dt

from fitcast.sources import schemas

D = dt.date
START = D(2020, 1, 1)


def parts():
    return [("P1", True), ("P1", True), ("P2", True), ("P3", False), ("P4", True), ("P5", None)]


def vehicles():
    return [
        ("V1", "US", "F", "B1", "R1", ["A", "C"]),
        ("V2", "US", "F", "B1", "R2", ["B"]),
        ("V3", "DE", "F", "B2", "R1", None),
        ("V4", "DE", "AF", "B1", "R1", ["A"]),
        ("V5", None, "F", None, None, []),
    ]


def rules():
    def r(rid, part, model, bm, br, market, pos, req, vf=START, vt=None, active=True):
        return (rid, "v1", part, model, bm, br, market, pos, req, vf, vt, active)
    return [
        r("X1", "P1", "F", "B1", "R1", "US", "FRONT", ["A"]),
        r("X2", "P1", "F", "B1", None, None, "REAR", []),
        r("X3", "P2", "F", None, "R1", None, "ENGINE", None, vt=D(2025, 12, 31)),
        r("X4", "P4", "F", None, None, None, None, [], vf=D(2025, 12, 31)),
        r("X5", "P2", "AF", None, None, "US", "FRONT", []),
        r("X6", "P2", "AF", None, None, "DE", "FRONT", ["A", "C"]),
        r("X7", "P3", "F", None, None, None, "FRONT", []),
        r("X8", "P2", None, None, None, None, "FRONT", []),
        r("X9", "P2", "F", None, None, None, "FRONT", [], vt=D(2025, 12, 30)),
        r("X10", "P2", "F", None, None, None, "FRONT", [], active=False),
        r("X11", "P5", "F", None, None, None, "FRONT", []),
    ]


def fleet():
    return [
        ("V1", "US", 9, START, None, True),
        ("V2", "US", 9, START, D(2025, 6, 30), True),
        ("V2", "US", 10, D(2025, 7, 1), None, True),
        ("V3", "DE", 25, START, D(2025, 1, 1), True),
        ("V4", "DE", 3, START, D(2024, 12, 31), True),
        ("V5", "XX", 3, START, None, True),
    ]


def rates():
    return [
        ("P1", "US", 0, 9, 0.25, True), ("P1", "US", 10, 20, 0.5, True),
        ("P2", "US", 0, 9, 0.25, True), ("P2", "US", 5, 12, 0.5, True),
        ("P2", "DE", 0, 20, 0.25, True), ("P4", "US", 0, 20, 0.5, False),
    ]


def claims():
    t = dt.datetime(2025, 7, 1)
    return [
        ("C1", "V1", "US", "P1", D(2025, 6, 15), "APPROVED", 2.0, t),
        ("C2", "V2", "US", "P1", D(2025, 6, 15), "REJECTED", 1.0, t),
        ("C3", "V1", "US", "P1", D(2024, 12, 31), "APPROVED", 1.0, t),
        ("C4", "V9", "US", "P2", D(2025, 1, 1), "APPROVED", 1.0, t),
        ("C5", "V1", "FR", "P1", D(2025, 6, 15), "APPROVED", 1.0, t),
        ("C6", "V1", "US", "P1", D(2025, 6, 15), "approved", 1.0, t),
    ]


def sales():
    t = dt.datetime(2025, 8, 1)
    return [
        ("S1", "US", "P1", D(2025, 7, 15), 2.0, t),
        ("S2", "DE", "P2", D(2025, 7, 15), 1.0, t),
        ("S3", "US", "P2", D(2024, 7, 15), 1.0, t),
        ("S4", "FR", "P1", D(2025, 7, 15), 5.0, t),
    ]


def frames(spark):
    make = {
        "parts": (parts(), schemas.PARTS),
        "vehicles": (vehicles(), schemas.VEHICLES),
        "fitment_rules": (rules(), schemas.FITMENT_RULES),
        "fleet": (fleet(), schemas.FLEET),
        "replacement_rates": (rates(), schemas.REPLACEMENT_RATES),
        "claims": (claims(), schemas.CLAIMS),
        "commercial_sales": (sales(), schemas.COMMERCIAL_SALES),
    }
    return {k: spark.createDataFrame(rows, schema) for k, (rows, schema) in make.items()}


def write_folder(spark, path):
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path
