WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
dated AS (
    SELECT *, try_strptime(anomes, '%Y%m') AS month_start
    FROM current_snapshots
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])') AND anomes >= '000101'
),
aged AS (
    SELECT strftime(signed_at, '%Y%m') AS vintage, days_past_due,
           date_diff('month', signed_at, month_start)::INT AS months_on_book,
           max(days_past_due) OVER (PARTITION BY contract_id ORDER BY anomes) AS worst_so_far
    FROM dated JOIN credit_contracts USING (contract_id)
    WHERE months_on_book >= 0
)
SELECT vintage, months_on_book, count(*) AS n_contracts,
       count(*) FILTER (days_past_due > 30) AS n_over_30,
       count(*) FILTER (worst_so_far > 30) AS n_ever_over_30
FROM aged
GROUP BY ALL
