"""Air-quality steps: newest reading per station and pollutant, station
ratings, popup text, marker and cluster records.

All steps are lazy DataFrame transformations. The heavy one is the newest-row
ranking over the raw feed; it runs as a window with a group limit, so the hot
station that sends a tenth of all rows is cut to one row per map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.functions.columns import pm25_band, tile_columns, two_decimals, utc_iso_text
from terrasight.operators.ranking import latest_per_key

READING_COLUMNS = (
    "location", "city", "country", "pollutant", "value", "unit", "timestamp",
    "latitude", "longitude", "source_name", "averaged_over_in_hours",
)
STATION_KEYS = ("location", "city", "latitude", "longitude")


def country_candidates(spark: SparkSession, readings: DataFrame, country: str) -> DataFrame:
    """Readings of one country (matched exactly, bound as a typed parameter)
    that carry both coordinates. The filter runs before any ranking and is
    pushed into the Parquet scan."""
    return spark.sql(
        "SELECT * FROM {readings} WHERE country = :country "
        "AND latitude IS NOT NULL AND longitude IS NOT NULL",
        args={"country": country},
        readings=readings,
    )


def newest_first() -> list[Column]:
    """Ranking of readings: newest timestamp, then greatest value (NaN above
    every number, NULL below all), then the remaining columns so that the
    choice among otherwise tied rows is deterministic."""
    rest = [c for c in READING_COLUMNS if c not in ("timestamp", "value")]
    return [F.col("timestamp").desc_nulls_last(), F.col("value").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def latest_readings(candidates: DataFrame, keys: tuple[str, ...] = ("location", "pollutant")) -> DataFrame:
    """Newest reading per key, all reading columns unchanged."""
    return latest_per_key(candidates.select(*READING_COLUMNS), list(keys), newest_first())


def station_groups(latest: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per station group (extra keys, location, city, latitude,
    longitude) with a non-NULL city: pm25, has_pm25, colour, label and the
    number of latest readings in the group."""
    is_pm25 = F.col("pollutant") == F.lit(C.PM25)
    grouped = (
        latest.where(F.col("city").isNotNull())
        .groupBy(*extra_keys, *STATION_KEYS)
        .agg(
            F.max(F.when(is_pm25, F.col("value"))).alias("pm25"),
            F.bool_or(is_pm25).alias("has_pm25"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    band = pm25_band(F.col("pm25"))
    return grouped.select(
        *extra_keys,
        *STATION_KEYS,
        "pm25",
        "has_pm25",
        F.when(F.col("has_pm25"), band["color"]).otherwise(F.lit(C.NO_PM25_BAND[0])).alias("color"),
        F.when(F.col("has_pm25"), band["label"]).otherwise(F.lit(C.NO_PM25_BAND[1])).alias("label"),
        "n_readings",
    )


POPUP_HEAD = (
    '<br><table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
    "<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>"
)


def station_popups(latest: DataFrame) -> DataFrame:
    """Popup HTML per station group: a table of its latest readings ordered by
    pollutant (byte order). Text is inserted as stored."""
    rows = latest.where(F.col("city").isNotNull()).select(
        *STATION_KEYS,
        F.struct(
            F.col("pollutant").alias("pollutant"),
            F.concat(
                F.lit("<tr><td>"), F.col("pollutant"),
                F.lit("</td><td>"), two_decimals(F.col("value")), F.lit(" "),
                F.coalesce(F.col("unit"), F.lit("None")),
                F.lit("</td><td>"), utc_iso_text(F.col("timestamp")), F.lit("</td></tr>"),
            ).alias("html"),
        ).alias("reading"),
    )
    grouped = rows.groupBy(*STATION_KEYS).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.array_sort(F.collect_list("reading")).alias("readings"),
    )
    body = F.array_join(F.transform(F.col("readings"), lambda r: r["html"]), "")
    return grouped.select(
        *STATION_KEYS,
        "n_readings",
        F.concat(
            F.lit("<b>"), F.col("location"), F.lit("</b><br>"), F.col("city"),
            F.lit(POPUP_HEAD), body, F.lit("</table>"),
        ).alias("popup"),
    )


def tooltip(location: Column, label: Column) -> Column:
    return F.concat(location, F.lit(" ("), label, F.lit(")"))


def station_snapshot(latest: DataFrame) -> DataFrame:
    """Rated stations with tooltip and popup: the station layer."""
    status = station_groups(latest)
    popups = station_popups(latest).drop("n_readings")
    joined = status.join(popups, list(STATION_KEYS), "inner")
    return joined.select(
        *STATION_KEYS, "pm25", "has_pm25", "color", "label",
        tooltip(F.col("location"), F.col("label")).alias("tooltip"),
        "popup", "n_readings",
    )


def station_markers(snapshot: DataFrame) -> DataFrame:
    """Map-ready marker records of the station layer."""
    return snapshot.select(
        F.lit(C.STATION_LAYER).alias("layer"),
        "location",
        "city",
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
        "color",
        F.lit(C.STATION_RADIUS).alias("radius"),
        F.lit(C.STATION_FILL_OPACITY).alias("fill_opacity"),
        "tooltip",
        "popup",
    )


def marker_clusters(markers: DataFrame, zmin: int, zmax: int) -> DataFrame:
    """Markers grouped per zoom level into web-map tiles, with counts and mean
    positions. Each marker is repeated once per zoom level."""
    zoomed = markers.select("lon", "lat", F.explode(F.sequence(F.lit(zmin), F.lit(zmax))).alias("zoom"))
    tiles = tile_columns(F.col("lon"), F.col("lat"), F.col("zoom"))
    return (
        zoomed.select("zoom", tiles["tile_x"].alias("tile_x"), tiles["tile_y"].alias("tile_y"), "lon", "lat")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    )
