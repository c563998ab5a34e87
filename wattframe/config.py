"""Fixed vocabulary shared by all jobs: block labels, column lists and defaults."""

from __future__ import annotations

# The four 6-hour blocks of a UTC day, in canonical order: hours 0-5, 6-11, 12-17, 18-23.
HOUR_BLOCKS = ("00-06", "06-12", "12-18", "18-24")
BLOCK_HOURS = 6

# Hourly weather measures, in the order they appear in the weather records.
WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)
BLOCK_MEASURES = tuple(f"avg_{m}_6h" for m in WEATHER_MEASURES)

# Building attributes copied into the learning table.
BUILDING_NUMERICS = ("square_feet", "floor_count", "year_built", "latent_y", "latent_s", "latent_r")

# Model inputs: nine numerics, then three categoricals that are one-hot encoded.
MODEL_NUMERIC_INPUTS = (
    "latent_y",
    "latent_s",
    "latent_r",
    "avg_air_temperature_6h",
    "avg_cloud_coverage_6h",
    "avg_dew_temperature_6h",
    "season_peak",
    "is_weekend",
    "floor_count",
)
MODEL_CATEGORICAL_INPUTS = ("hour_block", "primary_use", "site_id")
LABEL = "energy_6h"

# Columns of the learning table, in order.
LEARNING_COLUMNS = (
    "building_id",
    "date",
    "hour_block",
    "site_id",
    "primary_use",
    *BUILDING_NUMERICS,
    *BLOCK_MEASURES,
    "season_peak",
    "is_weekend",
    "energy_6h",
)

# Numeric columns profiled by the exploration reports, in order.
PROFILE_COLUMNS = (*BUILDING_NUMERICS, *BLOCK_MEASURES, "season_peak", "is_weekend", "energy_6h")

# Outlier search: the site whose sub-meters log in the wrong unit, and the daily energy threshold.
OUTLIER_SITE = "13"
OUTLIER_THRESHOLD = 1e8

# Defaults of the serving views and the live feeds.
RETENTION_DAYS = 30
RECENT_LIMIT = 5000
COMPARISON_DAYS = 30
PARTITION_COUNT = 16
HOURS_PER_BATCH = 6
WEATHER_WATERMARK = "24 hours"
FORECAST_WATERMARK = "48 hours"

