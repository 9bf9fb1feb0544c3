SELECT order_ym, shop_id,
       count(*) AS n_lines,
       count(*) FILTER (late) AS n_late_lines,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS revenue_at_close,
       coalesce(sum(revenue) FILTER (late), 0) AS late_revenue,
       coalesce(sum(revenue), 0) AS final_revenue
FROM (SELECT *, epoch_us(arrived_at) > epoch_us(order_month + INTERVAL 1 MONTH + INTERVAL 1 HOUR) AS late FROM sales)
WHERE order_month IS NOT NULL
GROUP BY ALL
