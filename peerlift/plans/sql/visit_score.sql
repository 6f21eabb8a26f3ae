SELECT ship_to_account_number, days_since_visit, visit_freq_days,
       max(opp_next_month * greatest(0.1, 1 + growth_pct / 100) * (days_since_visit / visit_freq_days) ** 2)
           AS visit_score
FROM score_features
JOIN action_recency USING (ship_to_account_number)
JOIN contact_policy USING (ship_to_account_number)
GROUP BY ALL
