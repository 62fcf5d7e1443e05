WITH rows_by_quarter AS (
    SELECT
        CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter,
        month(purchase_date) AS month,
        city_id,
        coalesce(category, 'Unknown category') AS category,
        purchase_amount
    FROM purchases
    WHERE purchase_date IS NOT NULL
),
full_quarters AS (
    SELECT quarter FROM rows_by_quarter GROUP BY quarter HAVING count(DISTINCT month) = 3
),
ends AS (
    SELECT min(quarter) AS first_quarter, max(quarter) AS last_quarter FROM full_quarters
),
groups AS (
    SELECT
        city_id,
        category,
        first_quarter,
        last_quarter,
        coalesce(sum(purchase_amount) FILTER (quarter = first_quarter), 0) AS first_revenue,
        coalesce(sum(purchase_amount) FILTER (quarter = last_quarter), 0) AS last_revenue
    FROM rows_by_quarter, ends
    WHERE first_quarter < last_quarter AND quarter IN (first_quarter, last_quarter)
    GROUP BY ALL
),
totals AS (
    SELECT
        *,
        sum(first_revenue) OVER (PARTITION BY city_id) AS city_first,
        sum(last_revenue) OVER (PARTITION BY city_id) AS city_last
    FROM groups
)
SELECT
    city_id,
    category,
    first_quarter,
    last_quarter,
    CAST(first_revenue AS DECIMAL(28, 2)) AS first_revenue,
    CAST(last_revenue AS DECIMAL(28, 2)) AS last_revenue,
    CASE WHEN first_revenue > 0
        THEN (CAST(last_revenue AS DOUBLE) - CAST(first_revenue AS DOUBLE)) / CAST(first_revenue AS DOUBLE) * 100
    END AS growth_pct,
    CASE WHEN city_first > 0 AND city_last > 0
        THEN CAST(last_revenue AS DOUBLE) / CAST(city_last AS DOUBLE) * 100
            - CAST(first_revenue AS DOUBLE) / CAST(city_first AS DOUBLE) * 100
    END AS share_change
FROM totals
