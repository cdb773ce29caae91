SELECT *,
    price AS item_revenue,
    price::DECIMAL(19, 2) + freight_value AS item_total_value,
    ifnull(price < 0, true) AS has_invalid_price,
    ifnull(freight_value < 0, true) AS has_invalid_freight
FROM raw_order_items
