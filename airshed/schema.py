"""Names shared by every layer: measures, pollutant labels and column groups."""

from __future__ import annotations

# Feed labels mapped to measure columns, in the feed's own label spelling.
LABEL_TO_MEASURE = {
    "PM2.5": "pm25_avg",
    "PM10": "pm10_avg",
    "SO2": "so2_avg",
    "NO2": "no2_avg",
    "NH3": "nh3_avg",
    "CO": "co_avg",
    "OZONE": "o3_avg",
}

# Scoring order of the seven measures and the names reported for them.
# Ties in the prominent pollutant go to the first name in this order.
SCORE_MEASURES = ("pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg")
POLLUTANT_NAMES = ("PM25", "PM10", "SO2", "NO2", "NH3", "CO", "O3")

# Column order of the wide station-hour table.
WIDE_MEASURES = ("pm10_avg", "pm25_avg", "so2_avg", "nh3_avg", "no2_avg", "co_avg", "o3_avg")

# Marker the feed writes for a missing reading.
MISSING_MARKER = "NA"

PLACE = ("country", "state", "city")
STATION = ("country", "state", "city", "station")
COORDS = ("latitude", "longitude")
# The six columns that identify a location row.
LOCATION = ("latitude", "longitude", "country", "state", "city", "station")
# Grouping keys of the pivot: one wide row per snapshot time and location.
WIDE_KEYS = ("idx_record_ts", "country", "state", "city", "station", "latitude", "longitude")

AUDIT = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")

COORD_TYPE = "decimal(12,7)"
DISPLAY_COORD_TYPE = "decimal(10,7)"
MEAN_TYPE = "decimal(16,6)"

# Text fields of one feed record, as written by the feed.
RECORD_TEXT_FIELDS = (
    "country", "state", "city", "station", "last_update", "latitude", "longitude",
    "pollutant_id", "pollutant_min", "pollutant_max", "pollutant_avg",
)
