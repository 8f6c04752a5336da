"""Geocode incidents that lack coordinates by matching them to parcels on the same street."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from areal.functions.columns import evaluate_once, named_struct
from areal.functions.text import ascii_upper, trimmed
from areal.operators.lookup import join_lookup
from areal.operators.ordering import with_nearest_values
from areal.plans.geography.neighborhoods import with_official_name
from areal.plans.geography.region import in_region
from areal.plans.incidents.rules import COORDINATE_COLUMNS
from areal.plans.parcels.ingest import load_parcels
from areal.sources.scratch import checkpoint
from areal.sources.tables import load

_STREET_KEY = ["neighborhood", "street"]
_ADDRESS_KEY = [*_STREET_KEY, "number"]


def parse_address(address_col: str) -> Column:
    """Parse an address into `number` and uppercase `street`. Both are null if either is missing."""
    number, street = (
        nullif(
            regexp_extract(trimmed(address_col), r"(?s)\A([0-9]{1,9}) (.+)", group),
            lit(""),
        )
        for group in (1, 2)
    )
    return evaluate_once(number=number.cast("int"), street=ascii_upper(trimmed(street)))


def geocode_incidents(
    incidents: DataFrame, parcels: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Match each incident without valid coordinates to the parcel with the nearest house number.

    The parcel must be on the same street in the same neighborhood, with no limit on the difference
    in house numbers. To avoid a many-to-many join, the distinct house numbers of incidents and
    parcels are sorted together, and each is compared with the preceding and following parcel.
    """
    ungeocoded = incidents.filter(~in_region(*COORDINATE_COLUMNS).eqNullSafe(True))
    normalized = with_official_name(
        ungeocoded.select("incident_id", "address", _STREET_KEY[0]), neighborhoods
    )
    incident_addresses = checkpoint(normalized.select("*", parse_address("address")))

    code_lookup = neighborhoods.select("nhd_num", "nhd_name").toDF(
        "code", "neighborhood"
    )
    geocoded_parcels = parcels.filter(isnotnull("longitude")).withColumnRenamed(
        "neighborhood", "code"
    )
    parcel_addresses = join_lookup(geocoded_parcels, code_lookup, "code").select(
        "neighborhood",
        parse_address("address"),
        struct("parcel_id", *COORDINATE_COLUMNS).alias("parcel"),
    )
    distinct_addresses = (
        parcel_addresses.unionByName(
            incident_addresses.select(*_ADDRESS_KEY), allowMissingColumns=True
        )
        .dropna(subset=_ADDRESS_KEY)
        .groupBy(*_ADDRESS_KEY)
        .agg(
            F.min(when(isnotnull("parcel"), struct("number", "parcel"))).alias("house")
        )
    )

    def build_candidate(neighbor_col: str) -> Column:
        gap = F.abs(col(f"{neighbor_col}.number") - col("number"))
        return when(
            isnotnull(neighbor_col),
            named_struct(gap=gap, parcel=f"{neighbor_col}.parcel"),
        )

    matches = with_nearest_values(
        distinct_addresses, _STREET_KEY, "number", "house"
    ).select(
        *_ADDRESS_KEY,
        least(build_candidate("before"), build_candidate("after")).alias("best"),
    )
    match_kind = (
        when(isnull("number"), "no_address")
        .when(isnull("best"), "no_candidate")
        .when(col("best.gap") == 0, "exact")
        .otherwise("nearest")
    )
    return join_lookup(incident_addresses, matches, _ADDRESS_KEY).select(
        "incident_id",
        "address",
        "neighborhood",
        match_kind.alias("match_kind"),
        "best.parcel.parcel_id",
        col("best.gap").alias("number_gap"),
        *(f"best.parcel.{name}" for name in COORDINATE_COLUMNS),
    )


def incident_address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode incidents without valid coordinates using parcels on the same street."""
    incidents, neighborhoods = (
        load(spark, data_dir, table) for table in ("incidents", "neighborhoods")
    )
    return geocode_incidents(incidents, load_parcels(spark, data_dir), neighborhoods)
