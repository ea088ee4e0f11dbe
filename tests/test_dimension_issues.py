"""Dimension problems found on hand-made (made-up) dimension rows."""

from __future__ import annotations

import os
import tempfile

from tripflow.jobs.raw import dimension_issues


def test_every_kind_of_issue(spark):
    folder = tempfile.mkdtemp(prefix="tripflow-dims-")
    spark.createDataFrame([(1, "completo"), (1, "otro"), (2, "Completo ")], "id long, descripcion string").write.parquet(
        os.path.join(folder, "trip_states.parquet")
    )
    spark.createDataFrame(
        [(10, "Base", "-34,5", "-58,5"), (11, "Base", "-34,O", "NA"), (12, " Playa", None, "-58,1")],
        "id long, nombre string, lat string, long string",
    ).write.parquet(os.path.join(folder, "locations.parquet"))
    spark.createDataFrame(
        [(1, "Auto", "6,2 l", "none"), (2, "Moto ", None, "3 l")], "id long, tipo string, consumo_urbano string, consumo_120kmh string"
    ).write.parquet(os.path.join(folder, "vehicle_types.parquet"))
    got = {tuple(r) for r in dimension_issues(spark, folder).collect()}
    assert got == {
        ("trip_states", 1, "repeated_id"),
        ("trip_states", 2, "padded_label"),
        ("locations", 10, "shared_name"),
        ("locations", 11, "shared_name"),
        ("locations", 11, "bad_lat"),
        ("locations", 11, "bad_lon"),
        ("locations", 12, "bad_lat"),
        ("locations", 12, "padded_label"),
        ("vehicle_types", 1, "no_highway_rating"),
        ("vehicle_types", 2, "no_urban_rating"),
        ("vehicle_types", 2, "padded_label"),
    }
