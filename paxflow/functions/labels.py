"""Label lists of the traffic table's fixed-vocabulary columns.

A fixed code is the zero-based position of a label in its list, so the order
below is part of the data set's definition (Domestic 0, US 0, Low Fare 0, Terminal 1 0,
A 0, January 0).  Matching is exact: case and spaces count.
"""

GEO_SUMMARY = ("Domestic", "International")

GEO_REGION = (
    "US",
    "Canada",
    "Asia",
    "Europe",
    "Australia / Oceania",
    "Mexico",
    "Central America",
    "Middle East",
    "South America",
)

PRICE_CATEGORY = ("Low Fare", "Other")

TERMINAL = ("Terminal 1", "Terminal 2", "Terminal 3", "International", "Other")

BOARDING_AREA = ("A", "B", "C", "D", "E", "F", "G", "Other")

MONTH = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Columns with a fixed list, in the order cleaning tests them.
FIXED_LABELS = {
    "geo_summary": GEO_SUMMARY,
    "geo_region": GEO_REGION,
    "price_category_code": PRICE_CATEGORY,
    "terminal": TERMINAL,
    "boarding_area": BOARDING_AREA,
    "month": MONTH,
}
