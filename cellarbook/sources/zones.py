"""Default time zones for shops without a `state_zones` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Summer UTC offset in hours, zone name, and the states (and DC) that are primarily in that zone.
US_SUMMER_ZONES = (
    (
        -4,
        "Eastern",
        "CT DE DC FL GA IN KY ME MD MA MI NH NJ NY NC OH PA RI SC VT VA WV",
    ),
    (-5, "Central", "AL AR IL IA KS LA MN MS MO NE ND OK SD TN TX WI"),
    (-6, "Mountain", "CO ID MT NM UT WY"),
    (-7, "Pacific/AZ", "AZ CA NV OR WA"),
    (-8, "Alaska", "AK"),
    (-10, "Hawaii", "HI"),
)


def us_summer_zones(spark: SparkSession) -> DataFrame:
    """Return `US_SUMMER_ZONES` as a DataFrame with the `state_zones` schema."""
    rows = [
        (state, offset, name)
        for offset, name, states in US_SUMMER_ZONES
        for state in states.split()
    ]
    return spark.createDataFrame(
        rows, "state_code string, utc_offset int, zone_name string"
    )
