"""Column expressions shared by the jobs: PM2.5 bands, text formats, spectral
indices, true-colour stretch and web-map tile coordinates.

All of these are built-in Spark expressions (whole-stage code generation)
except `two_decimals`, which needs Python's correctly rounded float formatting
and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from terrasight import config as C

# --- PM2.5 bands ---------------------------------------------------------------


def pm25_band(value: Column) -> Column:
    """struct(color, label, band_rank) of a PM2.5 value.

    The first band whose inclusive upper bound holds the value wins, so
    negatives are Good. NaN and NULL are Unknown (rank 0). The last arm keeps
    an explicit `<= +inf` test because Spark orders NaN above every number.
    """
    unknown = F.struct(F.lit(C.UNKNOWN_BAND[0]).alias("color"), F.lit(C.UNKNOWN_BAND[1]).alias("label"), F.lit(0).alias("band_rank"))
    expr = F.when(value.isNull() | F.isnan(value), unknown)
    for rank, (bound, color, label) in enumerate(C.PM25_BANDS, start=1):
        arm = F.struct(F.lit(color).alias("color"), F.lit(label).alias("label"), F.lit(rank).alias("band_rank"))
        expr = expr.when(value <= F.lit(bound), arm)
    return expr.otherwise(unknown)


def band_dimension_rows() -> list[tuple[int, str, str]]:
    """(rank, label, color) for every possible station rating, in report order."""
    rows = [(rank, label, color) for rank, (_, color, label) in enumerate(C.PM25_BANDS, start=1)]
    rows.append((len(rows) + 1, C.UNKNOWN_BAND[1], C.UNKNOWN_BAND[0]))
    rows.append((len(rows) + 1, C.NO_PM25_BAND[1], C.NO_PM25_BAND[0]))
    return rows


# --- text ----------------------------------------------------------------------


def _format_two_decimals(values: pd.Series) -> pd.Series:
    return pd.Series(["nan" if v is None or v != v else f"{v:.2f}" for v in values.tolist()], index=values.index)


@pandas_udf(T.StringType())
def _two_decimals_udf(values: pd.Series) -> pd.Series:
    return _format_two_decimals(values)


def two_decimals(value: Column) -> Column:
    """A double as text with two decimals, correctly rounded from the exact
    binary value (2.675 -> '2.67'); NaN and NULL print 'nan'."""
    return _two_decimals_udf(value)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp (TIMESTAMP_NTZ), whatever the
    session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_iso_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00' in UTC whatever the session zone;
    the fraction appears only when the microseconds are non-zero."""
    wall = utc_wall_clock(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00"))


# --- spectral indices ------------------------------------------------------------


def reflectance(dn: Column) -> Column:
    """Surface reflectance from a digital number (DN * 0.0001)."""
    return dn.cast("double") * F.lit(C.REFLECTANCE_SCALE)


def normalized_difference(a: Column, b: Column) -> Column:
    """(a - b) / (a + b): NULL in gives NULL, a negative input gives NULL and a
    zero denominator gives 0."""
    return (
        F.when(a.isNull() | b.isNull() | (a < 0) | (b < 0), F.lit(None).cast("double"))
        .when((a + b) == 0, F.lit(0.0))
        .otherwise((a - b) / (a + b))
    )


def evi(blue: Column, red: Column, nir: Column) -> Column:
    """Enhanced vegetation index 2.5 * ((NIR - RED) / (NIR + 6 RED - 7.5 BLUE + 1))
    over reflectance; NULL in gives NULL, a zero denominator gives 0."""
    den = nir + F.lit(6.0) * red - F.lit(7.5) * blue + F.lit(1.0)
    return (
        F.when(blue.isNull() | red.isNull() | nir.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(0.0))
        .otherwise(F.lit(2.5) * ((nir - red) / den))
    )


def stretch_channel(v: Column, vmax: float = C.TRUE_COLOR_MAX) -> Column:
    """Linear stretch of reflectance [0, vmax] to 0..255; NULL stays NULL."""
    t = F.least(F.greatest(v / F.lit(vmax), F.lit(0.0)), F.lit(1.0))
    return F.when(v.isNull(), F.lit(None).cast("int")).otherwise(F.floor(F.lit(255.0) * t + F.lit(0.5)).cast("int"))


# --- web map tiles -----------------------------------------------------------------


def mercator_xy(lon: Column, lat: Column, zoom: Column) -> tuple[Column, Column]:
    """Fractional web-Mercator tile coordinates (X, Y) at a zoom level."""
    n = F.pow(F.lit(2.0), zoom.cast("double"))
    p = F.radians(lat)
    x = (lon + F.lit(180.0)) / F.lit(360.0) * n
    y = (F.lit(1.0) - F.ln(F.tan(p) + F.lit(1.0) / F.cos(p)) / F.lit(math.pi)) / F.lit(2.0) * n
    return x, y


def tile_columns(lon: Column, lat: Column, zoom: Column, tile_size: int = C.TILE_SIZE) -> dict[str, Column]:
    """tile_x, tile_y and the pixel (col, row) inside the tile."""
    x, y = mercator_xy(lon, lat, zoom)
    return {
        "tile_x": F.floor(x).cast("long"),
        "tile_y": F.floor(y).cast("long"),
        "col": F.pmod(F.floor(x * F.lit(float(tile_size))), F.lit(tile_size)).cast("int"),
        "row": F.pmod(F.floor(y * F.lit(float(tile_size))), F.lit(tile_size)).cast("int"),
    }


def zoom_range(zmin: int, zmax: int) -> Column:
    """Array of zoom levels zmin..zmax, to be exploded."""
    return F.sequence(F.lit(zmin), F.lit(zmax))
