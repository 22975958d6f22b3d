"""Feature rows for scoring hypothetical customers in what-if scenarios."""

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from staypower.operators.countries import CountryGroups
from staypower.settings import Scenario
from staypower.sources import schemas
from staypower.sources.tables import create_local_df

# Fixed assumptions for the features that an analyst can't configure.
ITEMS_PER_INVOICE = 3
HISTORY_DAYS = 365
SEASON = 2
COUNTRY = "United Kingdom"


def create_scenario_table(spark: SparkSession, *scenarios: Scenario) -> DataFrame:
    """Create a DataFrame from the given scenarios, with IDs starting at 1."""
    rows = [
        (scenario_id, *astuple(scenario))
        for scenario_id, scenario in enumerate(scenarios, start=1)
    ]
    return create_local_df(spark, rows, schemas.SCENARIOS)


def complete_scenarios(scenarios: DataFrame, countries: CountryGroups) -> DataFrame:
    """Build a complete feature row of doubles per scenario, including indicators for the given country groups."""
    defaults = asdict(Scenario())
    settings = scenarios.fillna(defaults).select(
        "scenario_id", *(col(name).cast("double") for name in defaults)
    )
    profiles = settings.withColumns(
        {
            "total_items": col("frequency") * ITEMS_PER_INVOICE,
            "tenure": greatest(HISTORY_DAYS - col("recency"), lit(1)),
            "return_rate": col("return_pct") / 100,
            "season": lit(SEASON),
            "country": lit(COUNTRY),
        }
    )
    features = countries.encode(profiles.drop("return_pct"))
    return features.select(
        "scenario_id", *(col(name).cast("double") for name in features.columns[1:])
    )
