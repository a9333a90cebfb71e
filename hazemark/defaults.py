"""Default pollutants, periods and limits. Each can be overridden by a job or report argument."""

from datetime import datetime, timedelta, timezone
from typing import NamedTuple


class Parameter(NamedTuple):
    """A monitored pollutant: its source id, and the name and unit to store."""

    parameter_id: int
    parameter_name: str
    unit: str


MICROGRAMS_PER_M3 = "µg/m³"
DEFAULT_PARAMETERS = (
    Parameter(2, "pm25", MICROGRAMS_PER_M3),
    Parameter(5, "no2", MICROGRAMS_PER_M3),
)

# A PM2.5 reading strictly above this is an exceedance.
PM25_LIMIT = 25

# Values outside this range are error codes or faults and are excluded from model fitting.
PLAUSIBLE_RANGE = (0, 1000)

PM25_PERIOD = timedelta(days=7)
NO2_PERIOD = timedelta(days=3)
FIRST_LOAD_PERIOD = timedelta(days=7)

# Records per source API page. A full page means another page follows.
PAGE_SIZE = 200

# Default reference time ("now") for the named queries.
RUN_TIME = datetime(2024, 1, 31, tzinfo=timezone.utc)
