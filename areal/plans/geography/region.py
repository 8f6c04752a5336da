"""Bounds, counties and grid settings for the study region."""

from pyspark.sql import Column

from areal.functions.columns import ColumnOrName, as_column

# Bounding box of the region in degrees, and FIPS codes of the two counties containing the towns.
LONGITUDE_RANGE = (-97.0, -87.0)
LATITUDE_RANGE = (35.0, 44.0)
COUNTIES = ("189", "510")

# Approximate minimum cell size for tiling.
MIN_CELL_METRES = 64.0
MIN_CELL_DEGREES = 0.001


def in_region(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check whether a point is within the region's inclusive bounds.

    Zero or swapped coordinates fail the check.
    """
    return as_column(longitude).between(*LONGITUDE_RANGE) & as_column(latitude).between(
        *LATITUDE_RANGE
    )
