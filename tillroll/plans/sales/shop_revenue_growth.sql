WITH monthly AS (
    SELECT shop_id, order_ym, order_month, sum(revenue) AS total,
           sum(sum(revenue)) OVER (PARTITION BY order_ym) AS chain
    FROM sales
    WHERE order_month IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT now.shop_id, now.order_ym, now.total AS total_revenue,
       if(now.chain > 0, now.total / now.chain, NULL) AS chain_share,
       if(month_ago.total > 0, now.total / month_ago.total, NULL) AS month_ratio,
       if(year_ago.total > 0, now.total / year_ago.total, NULL) AS year_ratio
FROM monthly AS now
LEFT JOIN monthly AS month_ago
    ON month_ago.shop_id = now.shop_id AND month_ago.order_month = now.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago
    ON year_ago.shop_id = now.shop_id AND year_ago.order_month = now.order_month - INTERVAL 1 YEAR
