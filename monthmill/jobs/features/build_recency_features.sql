WITH population AS (
    SELECT DISTINCT customer_id, anomes, last_day(try_strptime(anomes, '%Y%m')) AS month_end
    FROM publico_layout9
    WHERE customer_id IS NOT NULL
      AND regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])') AND anomes >= '000101'
),
facts(kind, customer_id, day) AS (
    SELECT 'payment', customer_id, paid_at::DATE
    FROM payments JOIN credit_contracts USING (contract_id)
    WHERE amount > 0
    UNION SELECT 'event', customer_id, event_ts::DATE FROM web_events
    UNION SELECT 'contract', customer_id, signed_at::DATE FROM credit_contracts
)
SELECT p.customer_id,
       (month_end - max(day) FILTER (kind = 'payment'))::INT AS days_since_payment,
       (month_end - max(day) FILTER (kind = 'event'))::INT AS days_since_web_event,
       (month_end - min(day) FILTER (kind = 'contract'))::INT AS days_since_first_contract,
       anomes
FROM population p LEFT JOIN facts f ON f.customer_id = p.customer_id AND day <= month_end
GROUP BY p.customer_id, anomes, month_end
