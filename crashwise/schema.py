"""Names and types of the collision data model.

Two spellings of the 29 collision columns exist: the snake_case names of the
typed `collisions` table, and the CamelCase names of the report layer (the
names the published reports use).  Both lists are in schema order, so binding
between them, and to the CSV export header, is by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the typed collisions table, in schema order.
TABLE_COLUMNS = [
    "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude",
    "location", "on_street_name", "cross_street_name", "off_street_name",
    "persons_injured", "persons_killed",
    "pedestrians_injured", "pedestrians_killed",
    "cyclist_injured", "cyclist_killed",
    "motorist_injured", "motorist_killed",
    "factor_vehicle_1", "factor_vehicle_2", "factor_vehicle_3",
    "factor_vehicle_4", "factor_vehicle_5",
    "unique_key",
    "vehicle_type_1", "vehicle_type_2", "vehicle_type_3",
    "vehicle_type_4", "vehicle_type_5",
]

# Report-layer column names, in the same order.
DATE = "Date"
TIME = "Time"
BOROUGH = "Borough"
ZIP_CODE = "ZipCode"
LATITUDE = "Latitude"
LONGITUDE = "Longitude"
LOCATION = "Location"
ON_STREET = "OnStreetName"
CROSS_STREET = "CrossStreetName"
OFF_STREET = "OffStreetName"
PERSONS_INJURED = "NumberOfPersonsInjured"
PERSONS_KILLED = "NumberOfPersonsKilled"
UNIQUE_KEY = "UniqueKey"
FACTOR_SLOTS = [f"ContributingFactorVehicle{i}" for i in range(1, 6)]
VEHICLE_SLOTS = [f"VehicleTypeCode{i}" for i in range(1, 6)]

REPORT_COLUMNS = [
    DATE, TIME, BOROUGH, ZIP_CODE, LATITUDE, LONGITUDE, LOCATION,
    ON_STREET, CROSS_STREET, OFF_STREET,
    PERSONS_INJURED, PERSONS_KILLED,
    "NumberOfPedestriansInjured", "NumberOfPedestriansKilled",
    "NumberOfCyclistInjured", "NumberOfCyclistKilled",
    "NumberOfMotoristInjured", "NumberOfMotoristKilled",
    *FACTOR_SLOTS,
    UNIQUE_KEY,
    *VEHICLE_SLOTS,
]

# Header line of a CSV export file: the 29 upper-case field names, in order.
EXPORT_HEADER_NAMES = [
    "DATE", "TIME", "BOROUGH", "ZIP CODE", "LATITUDE", "LONGITUDE", "LOCATION",
    "ON STREET NAME", "CROSS STREET NAME", "OFF STREET NAME",
    "NUMBER OF PERSONS INJURED", "NUMBER OF PERSONS KILLED",
    "NUMBER OF PEDESTRIANS INJURED", "NUMBER OF PEDESTRIANS KILLED",
    "NUMBER OF CYCLIST INJURED", "NUMBER OF CYCLIST KILLED",
    "NUMBER OF MOTORIST INJURED", "NUMBER OF MOTORIST KILLED",
    "CONTRIBUTING FACTOR VEHICLE 1", "CONTRIBUTING FACTOR VEHICLE 2",
    "CONTRIBUTING FACTOR VEHICLE 3", "CONTRIBUTING FACTOR VEHICLE 4",
    "CONTRIBUTING FACTOR VEHICLE 5",
    "UNIQUE KEY",
    "VEHICLE TYPE CODE 1", "VEHICLE TYPE CODE 2", "VEHICLE TYPE CODE 3",
    "VEHICLE TYPE CODE 4", "VEHICLE TYPE CODE 5",
]
EXPORT_HEADER = ",".join(EXPORT_HEADER_NAMES)

_INT_COLUMNS = {ZIP_CODE, PERSONS_INJURED, PERSONS_KILLED,
                "NumberOfPedestriansInjured", "NumberOfPedestriansKilled",
                "NumberOfCyclistInjured", "NumberOfCyclistKilled",
                "NumberOfMotoristInjured", "NumberOfMotoristKilled"}
_FLOAT_COLUMNS = {LATITUDE, LONGITUDE}


def _report_type(name: str) -> T.DataType:
    if name == DATE:
        return T.DateType()
    if name == TIME:
        return T.TimestampNTZType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _FLOAT_COLUMNS:
        return T.FloatType()
    return T.StringType()


# Declared schema of a collision record in the report layer, bound by position.
COLLISION_SCHEMA = T.StructType(
    [T.StructField(name, _report_type(name), True) for name in REPORT_COLUMNS])

# The same record with every field as text: the shape CSV splitting produces.
COLLISION_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REPORT_COLUMNS])

INT_COLUMNS = [c for c in REPORT_COLUMNS if c in _INT_COLUMNS]
FLOAT_COLUMNS = [c for c in REPORT_COLUMNS if c in _FLOAT_COLUMNS]

# Derived and cleaned-table columns.
YEAR = "Year"
WEEK = "Week"
NUMBER_INJURED = "NumberInjured"
NUMBER_KILLED = "NumberKilled"
NUMBER_ACCIDENTS = "NumberAccidents"
NUMBER_LETHAL = "NumberLethalAccidents"
SUM_INJURED = "SumNumberInjured"
SUM_KILLED = "SumNumberKilled"
SUM_LETHAL = "SumNumberLethalAccidents"
LETHAL_SHARE = "AvgNumberLethalAccidents"
FACTOR = "ContributingFactor"
SLOT = "Slot"
PCT_DEATHS = "PercentageNumberDeaths"
PCT_LETHAL = "PercentageNumberLethalAccidents"

# Value that stands in for a missing borough.
BOROUGH_NOT_SPECIFIED = "BOROUGH_NOT_SPECIFIED"

# The ten columns of the cleaned table the reports read, in order.
CLEAN_COLUMNS = [DATE, BOROUGH, *FACTOR_SLOTS, UNIQUE_KEY, NUMBER_INJURED, NUMBER_KILLED]

# Titles the published result files use for the summed columns.
PUBLISHED_TITLES = {
    SUM_LETHAL: "sum(NumberLethalAccidents)",
    SUM_INJURED: "sum(NumberInjured)",
    SUM_KILLED: "sum(NumberKilled)",
}

# Rows of the export-lines table, as a stream of arriving lines carries them.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Rows of the corrections table.
REVISION_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("unique_key", T.StringType()),
    T.StructField("revised_at", T.TimestampNTZType()),
    T.StructField("persons_injured", T.IntegerType()),
    T.StructField("persons_killed", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("factor_vehicle_1", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
])
