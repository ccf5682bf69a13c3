"""Staging layer: one-to-one views that define which raw columns the marts may depend on."""

from pyspark.sql import DataFrame

from meterhouse.marts.specs import STAGING
from meterhouse.sources.tables import RawTables


def build_staging_tables(raw: RawTables) -> RawTables:
    """Select the declared columns of each raw table without casting, renaming or filtering."""
    return RawTables(lambda spec: raw.open(spec).select(STAGING[spec.name].columns))


def register_views(staging: RawTables) -> dict[str, DataFrame]:
    """Register the five ``stg_*`` temporary views and return their DataFrames by view name."""
    views = {STAGING[table].name: df for table, df in staging.by_name().items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
