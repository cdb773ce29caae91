-- Accepted items under their own product and seller ids, with their order's date and lateness.
SELECT i.*, order_purchase_date AS purchase_date, is_late_delivery,
    NOT (has_invalid_price OR has_invalid_freight) AS is_valid
FROM accepted_items i
LEFT JOIN accepted_orders USING (order_id)
