-- The sizing rules, on one row per series and measure.
WITH measured AS (
    SELECT ship_to_account_number, disease_category, species, tier_group, cluster, status,
           unnest(['sales', 'volume']) AS measure,
           unnest([clinic_avg_monthly_sales, clinic_avg_monthly_volume]) AS own,
           unnest([clinic_total_avg_sales, clinic_total_avg_volume]) AS own_total,
           unnest([clinic_dc_share, clinic_dc_share_volume]) AS own_share,
           unnest([cluster_avg_monthly_sales, cluster_avg_monthly_volume]) AS peers,
           unnest([cluster_dc_share, cluster_dc_share_volume]) AS peer_share,
           unnest([lost_monthly_sales, lost_monthly_volume]) AS former
    FROM series_mix
    JOIN next_step USING (ship_to_account_number)
    LEFT JOIN peer_benchmark USING (tier_group, cluster, disease_category, species)
    LEFT JOIN pre_loss_baseline USING (ship_to_account_number, disease_category, species)
    LEFT JOIN (SELECT * FROM series_months WHERE age = 0) USING (ship_to_account_number, disease_category, species)
), gapped AS (
    SELECT *, row_number() OVER best_first = 1 AS is_top,
           CASE WHEN is_top THEN if(peers - own >= 1e-6, peers - own, 0) END AS gap
    FROM measured
    WINDOW best_first AS (PARTITION BY measure, ship_to_account_number
        ORDER BY own DESC NULLS LAST, disease_category, species)
)
SELECT *, own_total + sum(gap) OVER (PARTITION BY measure, ship_to_account_number) AS reachable,
       greatest(own_share, peer_share) AS best_share,
       status IN ('Lost', 'Long term lost') AND former NOTNULL AS wins_back,
       CASE WHEN wins_back THEN former
            WHEN status = 'Never happened' AND peer_share < 0.2 THEN 0
            WHEN is_top AND peers - own <= 1e-7 THEN own
            ELSE best_share * reachable END AS expected,
       if(wins_back, former, expected - own) AS raw_extra,
       if(abs(raw_extra) < 1e-6, 0, raw_extra) AS extra
FROM gapped
