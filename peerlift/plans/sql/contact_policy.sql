-- Weights are listed for XLarge, Large, Medium, Small and Outliers.
WITH weights(tier_group, talk, visit) AS (
    VALUES ('A', [5, 4, 3, 2, 1], [12, 9, 6, 3, 3]),
           ('B', [4, 3, 2, 1, 1], [8, 6, 4, 2, 2]),
           ('C', [3, 2, 1, 0, 0], [4, 3, 2, 1, 1])
), placed AS (
    SELECT *, list_position(['XLarge', 'Large', 'Medium', 'Small', 'Outliers'], cluster) AS place FROM next_step
)
SELECT ship_to_account_number, tier_group, cluster,
       coalesce(talk[place], 0) AS talk_weight, coalesce(visit[place], 1) AS visit_weight,
       CASE tier_group WHEN 'A' THEN 30 WHEN 'B' THEN 45 ELSE 60 END AS visit_freq_days,
       12 AS education_freq_months,
       if(tier_group IN ('A', 'B'), 8, 12) AS sample_freq_months
FROM (SELECT DISTINCT ship_to_account_number FROM sales_spine)
LEFT JOIN placed USING (ship_to_account_number)
LEFT JOIN weights USING (tier_group)
