"""Flat-file columns and the composite keys used throughout the library.

A *cell* is a single value, keyed by data element, age and sex combo, period, org unit and
mechanism. A *site report* is all the data a mechanism reports for one org unit in one period, and a
*delivery* is the set of rows in one file that belong to one site report.
"""

CELL_IDS = (
    "dataelement",
    "period",
    "orgunit",
    "categoryoptioncombo",
    "attributeoptioncombo",
)
FLAT_COLUMNS = (*CELL_IDS, "value")

SERIES_IDS = ("dataelement", "orgunit", "categoryoptioncombo", "attributeoptioncombo")
REPORT_IDS = ("period", "orgunit", "attributeoptioncombo")

# Sort keys for rows and deliveries: a greater key means a later arrival.
ARRIVAL_ORDER = ("received_at", "file_id", "line_no")
DELIVERY_ORDER = ("received_at", "file_id")
