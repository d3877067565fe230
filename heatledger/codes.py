"""Constants for the trend store and the weather service."""

WEATHER_SITE = 140
ALIAS_TYPE = 7
VISIBLE = 0
ENABLED = 1
BASE_TEMPERATURE_CODE = 624
COOLING_CLASS = 622
METER_CLASS = 40
STATUS_OK = 200
STATUS_THROTTLED = 429

# Length of the station link in a weather point name, which has the form "<link>-<measurement>".
LINK_LENGTH = 4

# The twelve weather elements and the point class that stores each.
ELEMENT_CLASSES = {
    "temp": 13,
    "feelslike": 10145,
    "humidity": 97,
    "dew": 182,
    "precip": 10143,
    "precipprob": 10144,
    "windspeed": 694,
    "winddir": 695,
    "pressure": 692,
    "visibility": 10147,
    "cloudcover": 696,
    "uvindex": 10146,
}
ELEMENTS = tuple(ELEMENT_CLASSES)
TEMPERATURE_CLASS = ELEMENT_CLASSES["temp"]

# The weather service's timestamp field and request query parameters.
EPOCH_FIELD = "datetimeEpoch"
REQUEST_INCLUDE = "hours"
REQUEST_ELEMENTS = (
    "precip,precipprob,temp,feelslike,dew,humidity,pressure,windspeed,winddir,cloudcover,uvindex,"
    "visibility,datetimeEpoch"
)

# Inclusive range of physically possible values for each element. Temperatures are in °F.
PLAUSIBLE_RANGES = {
    "temp": (-80, 140),
    "feelslike": (-80, 140),
    "humidity": (0, 100),
    "dew": (-80, 140),
    "precip": (0, 250),
    "precipprob": (0, 100),
    "windspeed": (0, 250),
    "winddir": (0, 360),
    "pressure": (850, 1100),
    "visibility": (0, 250),
    "cloudcover": (0, 100),
    "uvindex": (0, 250),
}

# The standard base temperature for degree days, in °F.
STANDARD_BASE = 65.0
