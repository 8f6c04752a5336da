"""Refresh the parcel snapshot from the ZIP archives of multiple assessors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when

from areal.functions.projection import STATE_PLANE_FEET
from areal.functions.text import trimmed
from areal.jobs import Outcome, run_concurrently
from areal.operators.lookup import join_lookup
from areal.operators.profiling import labelled
from areal.plans.parcels.ingest import SOURCE_COLUMNS, parcel_snapshot
from areal.sources import storage
from areal.sources.scratch import checkpoint
from areal.sources.shapefile import (
    Needs,
    get_attribute,
    read_archives,
    report_invalid_files,
)


def load_parcel_delivery(
    record_archives: DataFrame,
    shape_archives: DataFrame,
    delivery: int,
    output_dir: str,
) -> Outcome:
    """Publish version `delivery` of `<output_dir>/snapshot` from archives (`source_id`, `body`).

    A source's rows are replaced only if its record and shape archives are both present and valid.
    Other sources keep their rows from the previous version. On each row, `delivery` identifies the
    delivery that supplied it and `outcome` holds its source's load status in the current one.
    Invalid archives are listed in `<output_dir>/faults`. Reloading a delivery is idempotent.
    """
    spark = record_archives.sparkSession
    path = f"{output_dir}/snapshot"
    records, shapes = run_concurrently(
        spark,
        lambda: read_archives(record_archives, needs=Needs.columns(SOURCE_COLUMNS)),
        lambda: read_archives(
            shape_archives, STATE_PLANE_FEET, Needs.columns(["handle"], shapes=True)
        ),
    )
    validation_results = labelled(
        "archive", {"records": records.verdicts, "shapes": shapes.verdicts}
    )
    invalid_archives = report_invalid_files(
        validation_results, f"{output_dir}/faults/delivery={delivery}"
    )
    has_both_archives = F.min("archive") < F.max("archive")
    load_status = coalesce(
        F.min("fault"), when(has_both_archives, "loaded").otherwise("no_archive")
    )
    source_statuses = checkpoint(
        validation_results.groupBy("source_id").agg(load_status.alias("outcome"))
    )
    valid_sources = source_statuses.filter("outcome = 'loaded'")

    incoming = parcel_snapshot(
        records.records.select(
            "source_id", *(get_attribute(n).alias(n) for n in SOURCE_COLUMNS)
        ),
        shapes.records.select(
            "source_id", get_attribute("handle").alias("handle"), "rings"
        ),
        "source_id",
    )
    address = nullif(trimmed("address"), lit(""))
    parcels = incoming.withColumns({"address": address, "delivery": lit(delivery)})
    parcels = parcels.join(valid_sources, "source_id", "semi")
    if (
        previous := storage.read_latest_version(spark, path, before=delivery)
    ) is not None:
        parcels = parcels.unionByName(
            previous.drop("outcome").join(valid_sources, "source_id", "anti")
        )
    snapshot = join_lookup(parcels, source_statuses, "source_id").fillna(
        {"outcome": "no_archive"}
    )
    return storage.publish_version(snapshot, path, delivery).report(
        "parcel delivery",
        delivery=delivery,
        faulty_archives=invalid_archives.figures["rows"],
    )
