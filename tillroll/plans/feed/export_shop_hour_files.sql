SELECT 'Shop-' || shop || strftime(order_hour, '-%Y%m%d-%H') AS shop_hour,
       order_id, product_id, nullif(product_name, '') AS product_name, amount, price, discount
FROM corrections
WHERE well_formed
