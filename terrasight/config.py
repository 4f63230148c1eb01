"""Default parameters shared by the air-quality and land-use jobs.

Every job takes these as overridable keyword arguments; nothing here is read
from the environment.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# --- Air quality -----------------------------------------------------------

DEFAULT_COUNTRY = "TH"
PM25 = "pm25"

# PM2.5 bands (ug/m3), upper bound inclusive, checked in this order:
# (upper bound, colour, label). The last bound is +infinity.
PM25_BANDS = (
    (12.0, "green", "Good"),
    (35.4, "yellow", "Moderate"),
    (55.4, "orange", "Unhealthy (sensitive groups)"),
    (150.4, "red", "Unhealthy"),
    (250.4, "purple", "Very Unhealthy"),
    (float("inf"), "darkred", "Hazardous"),
)
UNKNOWN_BAND = ("gray", "Unknown")
NO_PM25_BAND = ("gray", "No PM2.5 data")

# Pollutants that get their own column in the wide station table.
WIDE_POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co", "bc")

STATION_LAYER = "Stations"
STATION_RADIUS = 7
STATION_FILL_OPACITY = 0.85
CLUSTER_ZOOMS = (0, 18)

# --- Land use ----------------------------------------------------------------


@dataclass(frozen=True)
class Box:
    """Axis-aligned lon/lat rectangle, edges inclusive."""

    west: float
    south: float
    east: float
    north: float


DEFAULT_AOI = Box(west=100.45, south=14.25, east=100.65, north=14.45)

SEED = 42
SAMPLE_SALT = "_42"
SPLIT_SALT = "_42_split"
QUOTA_PER_CLASS = 200

# Tag keys the class rules look at.
TAG_KEYS = ("natural", "waterway", "landuse", "building")

# Ordered land-cover rules, first match wins. Each rule is a list of
# alternatives: (tag key, None) means "key present with any value",
# (tag key, (values...)) means "value equals one of these exactly".
CLASS_RULES = (
    (1, (("natural", ("water",)), ("waterway", None), ("landuse", ("reservoir",)))),
    (2, (("building", None), ("landuse", ("residential", "commercial", "industrial")))),
    (3, (("landuse", ("farmland", "meadow", "orchard", "vineyard")),)),
    (4, (("landuse", ("forest",)), ("natural", ("wood",)))),
)

POLYGON_FEATURE_TYPE = "multipolygons"

# Scene selection window: start inclusive, end exclusive; cloud strictly below.
WINDOW_START = _dt.date(2023, 1, 1)
WINDOW_END = _dt.date(2023, 12, 31)
MAX_CLOUD = 20.0

# Pixel grid origin: cell (px, py) spans lon [X0 + px*d, X0 + (px+1)*d) and
# lat (Y0 - (py+1)*d, Y0 - py*d].
GRID_X0 = 97.0
GRID_Y0 = 21.0

BANDS = ("B2", "B3", "B4", "B8", "B11", "B12")
QA_BAND = "QA60"
CLOUD_BITS = (1 << 10) | (1 << 11)  # opaque cloud, cirrus
REFLECTANCE_SCALE = 0.0001
INDICES = ("NDVI", "EVI", "NDWI", "NDBI")
FEATURES = BANDS + INDICES

TRAIN_FRACTION = 0.7
NUM_TREES = 100
MODEL_VERSION = "rf_v1"

TRUE_COLOR_MAX = 0.3
TILE_ZOOMS = (8, 14)
TILE_SIZE = 256
SAMPLE_RADIUS = 4

EARTH_RADIUS_KM = 6371.0088
