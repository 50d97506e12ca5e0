WITH events AS (
    SELECT DISTINCT *, strftime(event_ts, '%Y%m') AS anomes
    FROM web_events
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
),
from_params AS (
    SELECT customer_id, anomes,
           max(TRY_CAST(param_value AS BIGINT)) FILTER (
               param_key = 'amount' AND regexp_full_match(param_value, '[0-9]{1,18}')
           ) AS max_amount,
           count(DISTINCT param_value) FILTER (param_key = 'product') AS products
    FROM (SELECT customer_id, anomes, unnest(params, recursive := true) FROM events)
    GROUP BY ALL
)
SELECT customer_id, count(*) AS n_events,
       count(*) FILTER (event_name = 'simulation') AS n_simulations,
       count(*) FILTER (event_name = 'proposal') AS n_proposals,
       max_amount, coalesce(products, 0) AS n_products,
       count(*) FILTER (device.category = 'mobile') / count(*) AS mobile_share, anomes
FROM events LEFT JOIN from_params USING (customer_id, anomes)
GROUP BY ALL
