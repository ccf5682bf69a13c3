"""End-to-end pipeline from landed CSV files to the three cost breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import cost
from meterhouse.marts.mart import read_snowflake_mart, read_star_mart
from meterhouse.operators.sets import union_labelled
from meterhouse.plans.build import build_and_validate
from meterhouse.plans.load import (
    check_settings,
    load_valid_lines,
    read_published_raw_tables,
)
from meterhouse.sources.warehouse import Warehouse


def run_warehouse(spark: SparkSession, delivery_dir: str, output_dir: str) -> DataFrame:
    """Load a delivery, build and validate both marts, and return the cost breakdowns.

    Invalid lines are quarantined and failed checks are reported, but neither stops the run. Each
    stage publishes complete tables, so an interrupted job can safely be rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    check_settings(warehouse, delivery_dir)
    load_valid_lines(warehouse, delivery_dir)
    build_and_validate(warehouse, read_published_raw_tables(warehouse), gate=False)
    return build_cost_breakdowns(warehouse)


def build_cost_breakdowns(warehouse: Warehouse) -> DataFrame:
    """Aggregate request count and cost by model, by user industry and by company industry."""
    star = read_star_mart(warehouse)
    breakdowns = {
        "model": cost.by_model(star),
        "industry_star": cost.cost_by_user_industry(star),
        "industry_snowflake": cost.cost_by_company_industry(
            read_snowflake_mart(warehouse)
        ),
    }
    columns = ["group_value", "n_requests", "total_cost_usd"]
    return union_labelled(
        {name: df.toDF(*columns) for name, df in breakdowns.items()}, "question"
    )
