"""The mobility star: names of sections, tables, keys and measures.

The travel cube has six dimensions and six measures. Every operator in the
package takes its column names from here, so a cube with another shape only
needs another set of these tuples.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    section: str  # section name in the metadata file, and raw fact column
    table: str  # stored dimension table
    fact_key: str  # foreign key column of the stored fact table


@dataclass(frozen=True)
class Measure:
    raw: str  # column of the delivered fact file
    name: str  # column of the stored fact table
    precision: int  # stored as decimal(precision, 2)

    @property
    def decimal_type(self) -> str:
        return f"decimal({self.precision},2)"


# The six dimensions, in the order the surrogate key joins them.
DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("TravelMotives", "dim_travel_motives", "travel_motive_key"),
    Dimension("Population", "dim_population", "population_key"),
    Dimension("TravelModes", "dim_travel_modes", "travel_mode_key"),
    Dimension("Margins", "dim_margins", "margin_key"),
    Dimension("RegionCharacteristics", "dim_regions", "region_key"),
    Dimension("Periods", "dim_periods", "period_key"),
)

# The six measures: daily figures, then yearly ones (time per day in minutes,
# per year in hours).
MEASURES: tuple[Measure, ...] = (
    Measure("Trips_1", "trips_daily", 10),
    Measure("DistanceTravelled_2", "distance_daily", 10),
    Measure("TimeTravelled_3", "time_daily", 10),
    Measure("Trips_4", "trips_yearly", 12),
    Measure("DistanceTravelled_5", "distance_yearly", 12),
    Measure("TimeTravelled_6", "time_yearly", 10),
)

SECTIONS = tuple(d.section for d in DIMENSIONS)
DIM_TABLES = tuple(d.table for d in DIMENSIONS)
KEY_COLUMNS = tuple(d.fact_key for d in DIMENSIONS)
RAW_KEY_COLUMNS = SECTIONS
MEASURE_COLUMNS = tuple(m.name for m in MEASURES)
RAW_MEASURE_COLUMNS = tuple(m.raw for m in MEASURES)
RAW_COLUMNS = RAW_KEY_COLUMNS + RAW_MEASURE_COLUMNS

SECTION_TO_TABLE = {d.section: d.table for d in DIMENSIONS}
TABLE_TO_KEY = {d.table: d.fact_key for d in DIMENSIONS}
SECTION_TO_KEY = {d.section: d.fact_key for d in DIMENSIONS}

# Stored keys are varchar(20), titles of members varchar(255).
KEY_MAX_CHARS = 20
TITLE_MAX_CHARS = 255

# Separator of the surrogate key text, and the text written for a null key.
FACT_ID_SEPARATOR = "|"
NULL_KEY_TEXT = "nan"

# Stored column order of the fact table.
FACT_COLUMNS = ("fact_id",) + KEY_COLUMNS + MEASURE_COLUMNS + ("ingested_at",)
DIM_COLUMNS = ("key", "title", "description", "ingested_at")

# Source tables of a delivery and of the stored star.
META_FILES = "meta_files"
FACT_LINES = "fact_lines"
FACT_STORE = "fact_store"
