WITH states AS (
    SELECT seller_id, seller_region, valid_from
    FROM (
        FROM dim_seller
        UNION ALL BY NAME
        SELECT u.*, ifnull(region, 'Unknown') AS seller_region, change_date AS valid_from
        FROM seller_updates u
        LEFT JOIN state_regions ON state = upper(trim(u.seller_state, ' '))
        ANTI JOIN dim_seller d ON d.seller_id = u.seller_id AND u.change_date < d.valid_from
        WHERE u.seller_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY seller_id, valid_from ORDER BY update_id DESC) = 1
), changes AS (
    FROM states
    QUALIFY seller_region IS DISTINCT FROM
        lag(seller_region) OVER (PARTITION BY seller_id ORDER BY valid_from)
)
SELECT *,
    lead(valid_from, 1, DATE '9999-12-31') OVER timeline AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY seller_id ORDER BY valid_from)
