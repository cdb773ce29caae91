SELECT order_id, order_item_id, purchase_date, i.product_id, i.seller_id,
    p.valid_from AS product_valid_from, product_category_name_english, seller_region,
    seller_performance_segment
FROM sold_items i
LEFT JOIN scd2_product_history p
    ON p.product_id = i.product_id AND purchase_date >= p.valid_from AND purchase_date < p.valid_to
LEFT JOIN scd2_seller_region_history r
    ON r.seller_id = i.seller_id AND purchase_date >= r.valid_from AND purchase_date < r.valid_to
LEFT JOIN scd2_seller_segment_history s
    ON s.seller_id = i.seller_id AND purchase_date >= s.valid_from AND purchase_date < s.valid_to
