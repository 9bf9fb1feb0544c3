SELECT order_id, product_id, product_name, amount, price, discount, order_ym, order_year, file_name, shop_id, revenue
FROM file_sales
WHERE origin = 'shop'
