"""Default parameters for the standard reports."""

# Keywords for the case-sensitive and case-insensitive counts.
EXACT_KEYWORDS = ("whale", "ocean", "Ahab")
CASE_INSENSITIVE_KEYWORDS = ("creature", "death", "nature")

# Zero-based index of the state field in an address record: id,name,town,state,postcode,street.
STATE_FIELD_INDEX = 3

# Region or country filter for each temperature report, and the start year of the recent report.
MONTHLY_REGION = "Asia"
SORTED_YEARS_REGION = "Europe"
YEARS_REGION = "Africa"
WARMEST_CITIES_COUNTRY = "US"
CITIES_COUNTRY = "Jordan"
RECENT_YEAR = 2012

# Fraction of ratings used for training, and the seed for all random sampling.
TRAIN_FRACTION = 0.7
SEED = 42
