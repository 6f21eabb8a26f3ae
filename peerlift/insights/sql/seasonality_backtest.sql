WITH months AS (
    SELECT tier_group, cluster, ship_to_account_number, disease_category, species, month(invoice_month) AS number,
           sum(sales) FILTER (age > 11 AND status IN ('Active', 'New', 'Recover')) AS learned,
           sum(sales) FILTER (age <= 11) AS actual
    FROM aged_spine JOIN next_step USING (ship_to_account_number)
    WHERE cluster NOTNULL
    GROUP BY ALL
), peers AS (
    SELECT tier_group, cluster, disease_category, species, number,
           sum(learned)::DOUBLE / nullif(sum(sum(learned)) OVER w, 0)::DOUBLE AS peer_share
    FROM months
    GROUP BY 1, 2, 3, 4, 5
    WINDOW w AS (PARTITION BY tier_group, cluster, disease_category, species)
), tested AS (
    SELECT tier_group, cluster, ship_to_account_number, disease_category, species,
           sum(actual) AS total, nullif(sum(learned), 0) AS all_learned
    FROM months
    GROUP BY ALL
    HAVING total > 0
), trials AS (
    SELECT *, unnest([0, 25, 50, 75, 100]) AS peer_weight_pct
    FROM (SELECT *, unnest(range(1, 13)) AS number FROM tested) NATURAL LEFT JOIN months NATURAL LEFT JOIN peers
)
SELECT tier_group, peer_weight_pct, count(*) // 12 AS series_count, sum(total) FILTER (number = 1) AS actual_sales,
       sum(abs(total::DOUBLE * (peer_weight_pct / 100 * coalesce(peer_share, 0)
                                + (1 - peer_weight_pct / 100) * coalesce(learned::DOUBLE / all_learned::DOUBLE, 0))
               - coalesce(actual, 0)::DOUBLE)) AS abs_error,
       abs_error / actual_sales::DOUBLE AS error_ratio
FROM trials
GROUP BY 1, 2
