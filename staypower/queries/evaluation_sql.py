"""Reference SQL for the evaluation queries."""

CLASSIFICATION_REPORT = """
WITH judged AS (
    SELECT model_name, churned, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS label FROM prior_holdout
),
counted AS (
    SELECT model_name, label, count(*) FILTER (churned = label AND predicted = label) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
           count(*) FILTER (churned = label) AS n, coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, avg((churned = predicted)::INT) AS accuracy
    FROM judged GROUP BY 1, 2
)
SELECT model_name, label::VARCHAR AS class_label, p AS precision_score, r AS recall_score, f AS f1_score,
       n AS support, accuracy
FROM counted
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy) FROM counted GROUP BY 1
UNION ALL
SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT,
       max(accuracy)
FROM counted GROUP BY 1
"""

# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula, assigning tied rows their mean rank.
ROC_AUC = """
WITH ranked AS (
    SELECT model_name, churned,
           rank() OVER (PARTITION BY model_name ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mean_rank
    FROM prior_holdout
)
SELECT model_name, count(*) FILTER (churned = 1) AS positives, count(*) FILTER (churned = 0) AS negatives,
       (sum(mean_rank * churned) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_name
"""

PRECISION_RECALL_POINTS = """
WITH points AS (
    SELECT model_name, row_number() OVER falling AS point_no, probability AS threshold,
           (sum(count(*)) OVER falling)::BIGINT AS selected, sum(sum(churned)) OVER falling AS hits,
           sum(sum(churned)) OVER (PARTITION BY model_name) AS positives
    FROM prior_holdout GROUP BY model_name, probability
    WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC)
    QUALIFY positives > 0
)
SELECT model_name, point_no, threshold, selected, hits / selected AS precision_score,
       hits / positives AS recall_score
FROM points
UNION ALL SELECT model_name, 0, NULL, 0, 1, 0 FROM points WHERE point_no = 1
"""

PRECISION_RECALL_AUC = f"""
WITH strips AS (
    SELECT model_name,
           (recall_score - lag(recall_score) OVER along)
               * (precision_score + lag(precision_score) OVER along) / 2 AS area
    FROM ({PRECISION_RECALL_POINTS}) WINDOW along AS (PARTITION BY model_name ORDER BY point_no)
)
SELECT model_name, pr_auc, churn_rate
FROM (SELECT model_name, avg(churned) AS churn_rate FROM prior_holdout GROUP BY 1)
LEFT JOIN (SELECT model_name, sum(area) AS pr_auc FROM strips GROUP BY 1) USING (model_name)
"""

_THRESHOLD_TOTALS_CTE = """
selections AS (
    SELECT threshold_pct::INT AS threshold_pct, count(*) AS customers,
           sum(monetary * probability ORDER BY customer_id) AS at_risk
    FROM prior_holdout JOIN prior_scores USING (customer_id)
    JOIN range(10, 91) AS grid(threshold_pct) ON probability >= threshold_pct / 100
    WHERE model_name = 'forest' GROUP BY 1
)"""

PROFIT_SWEEP = f"""
WITH {_THRESHOLD_TOTALS_CTE}
SELECT threshold_pct, customers, at_risk * 0.25 AS revenue_saved, 15 * customers AS cost,
       revenue_saved - cost AS profit
FROM selections
"""

BEST_THRESHOLDS = f"""
SELECT row_number() OVER (ORDER BY profit DESC, threshold_pct)::INT AS profit_rank, *
FROM ({PROFIT_SWEEP}) QUALIFY profit_rank <= 10
"""

BEST_THRESHOLD_PER_PLAN = f"""
WITH {_THRESHOLD_TOTALS_CTE}
SELECT plan_id, choice.threshold_pct, choice.customers,
       coalesce(success_pct, 25) / 100 * choice.at_risk
           - coalesce(cost_per_customer, 15) * choice.customers AS profit
FROM (SELECT *, unnest((SELECT list(selections) FROM selections)) AS choice FROM campaign_plans)
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY profit DESC, choice.threshold_pct) = 1
"""

CALIBRATION_BINS = """
SELECT model_name, least(greatest(floor(10 * probability), 0), 9)::INT AS bin_no, count(*) AS customers,
       avg(probability) AS mean_probability, avg((churned = 1)::INT) AS churn_rate,
       sum(coalesce(monetary, 0) * probability) AS revenue_at_risk,
       sum(IF(churned = 1, coalesce(monetary, 0), 0)) AS churned_monetary
FROM prior_holdout LEFT JOIN prior_scores USING (customer_id) GROUP BY ALL
"""
