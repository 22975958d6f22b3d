"""Reference SQL for the decision queries."""

from staypower.queries.common_sql import RISK_BAND, SALES_CTE

_SCORED_CTE = f"""
scored AS (
    SELECT *, monetary * churn_probability AS at_risk, {RISK_BAND} AS risk_band,
           CASE WHEN recency <= 30 AND frequency >= 5 THEN 'Champion'
                WHEN recency <= 60 AND frequency >= 3 THEN 'Loyal'
                WHEN recency > 120 THEN 'At Risk' ELSE 'Other' END AS segment
    FROM prior_scores
),
ranked AS (
    SELECT *, row_number() OVER contact AS place, sum(at_risk) OVER contact AS reached
    FROM scored WINDOW contact AS (ORDER BY at_risk DESC, customer_id)
)"""

_OUTCOME_COLUMNS = """
    targeted, targeted * cost AS campaign_spend, success / 100 * coalesce(reached, 0) AS revenue_saved,
    revenue_saved - campaign_spend AS net_return,
    IF(campaign_spend > 0, 100 * net_return / campaign_spend, 0) AS roi_pct"""

RISK_ACTIONS = f"""
WITH {_SCORED_CTE}
SELECT customer_id, churn_probability, at_risk AS revenue_at_risk, segment, risk_band,
       CASE risk_band WHEN 'high' THEN 'retention_offer' WHEN 'moderate' THEN 'email_campaign'
                      ELSE 'none' END AS next_action
FROM scored
"""

SEGMENT_RISK = f"""
WITH {_SCORED_CTE}
SELECT segment, count(*) AS customers, avg(churn_probability) AS avg_churn_probability,
       sum(at_risk) AS revenue_at_risk
FROM scored GROUP BY segment
"""

PROBABILITY_HISTOGRAM = """
SELECT bin::INT AS bin_no, bin / 30 AS lower_edge, (bin + 1) / 30 AS upper_edge,
       count(customer_id) AS customers
FROM range(30) AS bins(bin)
LEFT JOIN prior_scores ON bin = least(greatest(floor(30 * churn_probability), 0), 29)
GROUP BY bin
"""

ACTION_LIST = f"""
WITH {_SCORED_CTE}
SELECT place::INT AS target_rank, customer_id, frequency, recency, at_risk AS revenue_at_risk,
       printf('£%,d', round_even(monetary, 0)::BIGINT) AS monetary_text,
       printf('£%,d', round_even(at_risk, 0)::BIGINT) AS revenue_at_risk_text,
       printf('%.1f%%', 100 * churn_probability) AS probability_text,
       printf('%.1f%%', 100 * return_rate) AS return_rate_text
FROM ranked WHERE place <= 20
"""

HIGH_RISK_TARGETS = f"""
WITH {_SCORED_CTE}
SELECT row_number() OVER (ORDER BY place)::INT AS target_rank, customer_id, monetary, churn_probability,
       at_risk AS revenue_at_risk
FROM ranked WHERE risk_band = 'high' QUALIFY target_rank <= 10
"""

PROFIT_CURVE = f"""
WITH {_SCORED_CTE}
SELECT customer_id, place AS target_rank, at_risk AS revenue_at_risk, reached * 0.25 AS revenue_saved,
       15 * place AS campaign_spend, revenue_saved - campaign_spend AS net_return, at_risk > 60 AS worthwhile
FROM ranked
"""

ROI_BY_PLAN = f"""
WITH {_SCORED_CTE},
plans AS (
    SELECT plan_id, coalesce(cost_per_customer, 15) AS cost, coalesce(success_pct, 25) AS success,
           greatest(least(coalesce(target_count, 100), (SELECT count(*) FROM scored WHERE risk_band = 'high')), 0)
               AS targeted
    FROM campaign_plans
)
SELECT plan_id, {_OUTCOME_COLUMNS} FROM plans LEFT JOIN ranked ON place = targeted
"""

DASHBOARD_OVERVIEW = f"""
WITH {_SCORED_CTE},
headline AS (
    SELECT count(*) AS customers, count(*) FILTER (risk_band = 'high') AS high_risk_customers,
           high_risk_customers / nullif(customers, 0) AS high_risk_share,
           coalesce(sum(at_risk), 0) AS total_revenue_at_risk,
           coalesce(sum(at_risk) FILTER (risk_band = 'high'), 0) AS high_risk_revenue,
           avg(churn_probability) AS avg_churn_probability,
           least(100, high_risk_customers) AS targeted, 15 AS cost, 25 AS success
    FROM scored
)
SELECT headline.* EXCLUDE (targeted, cost, success), {_OUTCOME_COLUMNS} FROM headline LEFT JOIN ranked ON place = targeted
"""

FLAT_AND_MODEL_RISK = f"""
WITH {SALES_CTE}
SELECT IF(churn_probability IS NULL, 'unscored', {RISK_BAND}) AS risk_band, count(*) AS customers,
       sum(spent) AS spend, spend * 0.35 AS flat_estimate, sum(spent * churn_probability) AS model_estimate
FROM (SELECT customer_id, sum(revenue)::DOUBLE AS spent FROM sales GROUP BY 1)
LEFT JOIN prior_scores USING (customer_id) GROUP BY 1
"""
