-- The region of each state code.
SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES
    ('Southeast', 'SP RJ MG ES'),
    ('South', 'PR SC RS'),
    ('Central-West', 'DF GO MT MS'),
    ('Northeast', 'BA SE AL PE PB RN CE PI MA'),
    ('North', 'AM RR AP PA TO RO AC')
) AS regions (region, states)
