SELECT order_id, shop_id, product_id, price,
       if(price < min_price, min_price, max_price) AS price_limit,
       if(price < min_price, 'below', 'above') AS alert,
       arrived_at
FROM sales JOIN menu_products USING (product_id)
WHERE price NOT BETWEEN min_price AND max_price
