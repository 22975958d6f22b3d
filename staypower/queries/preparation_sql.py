"""Reference SQL for the preprocessing queries whose results do not depend on randomness."""

_FEATURES = (
    "recency frequency monetary avg_order_value unique_products total_items tenure return_rate season "
    "country_france country_germany country_ireland country_other country_spain country_united_kingdom"
).split()

FEATURE_SCALES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature_name, {feature_no} AS feature_no, count(*) - count({name}) AS filled_nulls,
               coalesce(avg(value), 0) AS mean_value,
               IF(min(value) < max(value), stddev_pop(value), 1) AS scale_value
        FROM (SELECT {name}, coalesce({name}, 0)::DOUBLE AS value FROM prior_features)"""
    for feature_no, name in enumerate(_FEATURES, start=1)
)


def _standardize_sql(name: str) -> str:
    value = f"coalesce(given.{name}, 0)::DOUBLE"
    has_variance = f"min({value}) OVER () < max({value}) OVER ()"
    return f"IF({has_variance}, ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER (), 0) AS {name}"


STANDARDIZED_FEATURES = f"""
SELECT customer_id, {", ".join(map(_standardize_sql, _FEATURES))}, churned FROM prior_features AS given
"""

CLASS_WEIGHTS = """
SELECT customer_id, churned, count(*) OVER (PARTITION BY churned) AS class_size,
       count(*) OVER () / (count(DISTINCT churned) OVER () * class_size) AS weight
FROM prior_features
"""

CLASS_BALANCE = """
SELECT churned, rows_before, IF(rows_before > 1, max(rows_before) OVER (), rows_before) AS rows_after
FROM (SELECT churned, count(*) - round(count(*) / 5)::BIGINT AS rows_before FROM prior_features GROUP BY churned)
"""

COMPLETED_SCENARIOS = """
SELECT scenario_id, CAST(COLUMNS(* EXCLUDE (scenario_id)) AS DOUBLE)
FROM (
    SELECT scenario_id, coalesce(given.recency, 45) AS recency, coalesce(given.frequency, 8) AS frequency,
           coalesce(monetary, 800) AS monetary, coalesce(avg_order_value, 100) AS avg_order_value,
           coalesce(unique_products, 20) AS unique_products, 3 * coalesce(given.frequency, 8) AS total_items,
           greatest(365 - coalesce(given.recency, 45), 1) AS tenure,
           coalesce(return_pct, 5) / 100 AS return_rate, 2 AS season, 0 AS country_france,
           0 AS country_germany, 0 AS country_ireland, 0 AS country_other, 0 AS country_spain,
           1 AS country_united_kingdom
    FROM scenarios AS given
)
"""
