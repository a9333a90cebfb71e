"""Parse the source's country list and resolve each target's country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    expr,
    first,
    lit,
    lower,
    min_by,
    struct,
)

from hazemark.functions.text import name_key, strip
from hazemark.ingest.stations import locality_key
from hazemark.operators.joins import join_lookup
from hazemark.operators.merge import first_row_per_key
from hazemark.schema import MAX_LENGTH
from hazemark.session import materialize
from hazemark.sources.pages import decode_pages

COUNTRY_COLUMNS = ["country_id", "country_code", "country_name"]


def scan_countries(pages: DataFrame) -> DataFrame:
    """Return the unvalidated country records from the latest successful fetch."""
    decoded = decode_pages(pages, "struct<id: bigint, code: string, name: string>")
    fetches = decoded.groupBy("fetched_at").agg(bool_or("failed").alias("failed"))
    latest_successful_fetch = fetches.filter("not failed").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return (
        decoded.join(latest_successful_fetch, "fetched_at", "left_semi")
        .selectExpr("page", "posexplode(records) as (record_index, record)")
        .selectExpr(
            "page",
            "record_index",
            "record.id as country_id",
            "record.code as country_code",
            "record.name as country_name",
        )
        .distinct()
    )


def resolve_targets(
    targets: DataFrame, stored_countries: DataFrame, source_countries: DataFrame
) -> DataFrame:
    """Enrich each target with its country columns, `status`, `locality_name` and `locality_key`.

    The country name is looked up in `stored_countries`, falling back to `source_countries`. The status
    is 'stored', 'inserted' (not yet written to the warehouse), 'invalid' or 'unknown'. The country
    columns are null for the last two.
    """
    keyed_targets = targets.withColumn("country_key", name_key("country"))
    country_lookup = materialize(
        _lookup_countries_by_name(
            keyed_targets.select("country_key").distinct(),
            stored_countries,
            source_countries,
        ),
        "countries",
    )
    return join_lookup(
        keyed_targets, country_lookup, ["country_key"], ["target_id"], "left"
    ).select(
        *targets.columns,
        coalesce("status", lit("unknown")).alias("status"),
        "found.*",
        strip("locality").alias("locality_name"),
        locality_key("locality").alias("locality_key"),
    )


def _lookup_countries_by_name(
    country_keys: DataFrame, stored_countries: DataFrame, source_countries: DataFrame
) -> DataFrame:
    country = struct(*COUNTRY_COLUMNS)
    stored_countries = stored_countries.withColumn("country_key", lower("country_name"))
    source_countries = source_countries.withColumn("country_key", lower("country_name"))
    is_valid = expr(
        f"""coalesce(country_id != 0
                     and length(country_code) between 1 and {MAX_LENGTH["country_code"]}
                     and length(country_name) between 1 and {MAX_LENGTH["country_name"]}, false)"""
    )
    # A renamed country appears under several names; resolve them all to the first record that matches a target.
    country_window = Window.partitionBy("usable", "country_id").orderBy(
        "page", "record_index"
    )
    source_lookup = (
        first_row_per_key(source_countries, ["country_key"], ["page", "record_index"])
        .join(
            country_keys.join(stored_countries, "country_key", "left_anti"),
            "country_key",
        )
        .withColumn("usable", is_valid)
        .withColumn("first_taken", first(country).over(country_window))
        .join(
            stored_countries.select("country_id", country.alias("as_stored")),
            "country_id",
            "left",
        )
        .selectExpr(
            "country_key",
            "case when not usable then 'invalid' when as_stored is null then 'inserted' else 'stored' end as status",
            "if(usable, coalesce(as_stored, first_taken), null) as found",
        )
    )
    stored_lookup = stored_countries.groupBy("country_key").agg(
        lit("stored").alias("status"), min_by(country, "country_sk").alias("found")
    )
    return stored_lookup.unionByName(source_lookup)
