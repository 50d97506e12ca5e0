WITH RECURSIVE logins AS (
    SELECT DISTINCT visitor_id, customer_id FROM web_events WHERE customer_id IS NOT NULL
),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM logins
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN logins a ON a.customer_id = other JOIN logins b USING (visitor_id)
),
grouped AS (
    SELECT visitor_id, customer_id, min(other) AS group_id
    FROM logins JOIN reach USING (customer_id)
    GROUP BY ALL
),
sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS customers,
           count(DISTINCT visitor_id) AS visitors
    FROM grouped
    GROUP BY group_id
)
SELECT DISTINCT visitor_id, group_id, coalesce(customers, 0) AS n_customers,
       coalesce(visitors, 1) AS n_visitors
FROM (SELECT DISTINCT visitor_id FROM web_events)
LEFT JOIN grouped USING (visitor_id)
LEFT JOIN sizes USING (group_id)
