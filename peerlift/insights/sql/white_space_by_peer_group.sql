SELECT tier_group, cluster, disease_category, species,
       coalesce(MAP {'Active': 'buying', 'New': 'buying', 'Recover': 'buying', 'Lost': 'lost', 'Long term lost': 'lost',
                     'Never happened': 'never'}[scenario_disease_category], 'unknown') AS status_group,
       count(*) AS clinics, count(*) / max(members) AS clinic_share,
       count(*) FILTER (opportunity > 0) AS clinics_with_opportunity,
       coalesce(sum(opportunity) FILTER (opportunity > 0), 0) AS positive_opportunity
FROM clinic_opportunity
JOIN (SELECT tier_group, cluster, count(*) AS members FROM next_step GROUP BY ALL) USING (tier_group, cluster)
GROUP BY ALL
