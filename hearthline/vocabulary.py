"""Domain constants for listings: statuses, property types and locations."""

FOR_SALE = "For Sale"
PENDING = "Pending"
SOLD = "Sold"

# Statuses indicating that a listing is off the market.
EXIT_STATUSES = [SOLD, "Defunct", "Withdrawn", "Cancelled", "Expired"]

SINGLE_FAMILY = "Single Family"
CONDOMINIUM = "Condominium"

# Property types covered by the price models.
HOME_TYPES = [SINGLE_FAMILY, CONDOMINIUM]

# All property types, in report order.
PROPERTY_TYPES = [
    *HOME_TYPES,
    "Mobile",
    "Land",
    "Multiplex",
    "Cottage",
    "Commercial",
    "Industrial",
    "Other",
]

PENINSULA = "Halifax Peninsula"
OFF_PENINSULA = "Halifax, Off Peninsula"
DARTMOUTH = "Dartmouth"
OTHER_METRO = "HRM, Other"
REST_OF_PROVINCE = "Rest of Province"

# Location bins from the city centre outwards. All but the last make up the metropolitan area.
LOCATION_BINS = [PENINSULA, OFF_PENINSULA, DARTMOUTH, OTHER_METRO, REST_OF_PROVINCE]

# Peninsula districts, keyed by postal prefix.
PENINSULA_DISTRICTS = {
    "B3H": "South End",
    "B3J": "Downtown",
    "B3K": "North End",
    "B3L": "West End",
}

# Matches the postal prefixes of the metropolitan area.
METRO_PREFIX_PATTERN = r"\A(B2[V-Z]|B3[A-Z]|B4[A-G])\z"

# Provinces and territories, keyed by their code in the national postal file. PROVINCE is the one this project covers.
PROVINCES = {
    10: "NL",
    11: "PE",
    12: "NS",
    13: "NB",
    24: "QC",
    35: "ON",
    46: "MB",
    47: "SK",
    48: "AB",
    59: "BC",
    60: "YT",
    61: "NT",
    62: "NU",
}
PROVINCE = "NS"
