FROM scd2_product_history
