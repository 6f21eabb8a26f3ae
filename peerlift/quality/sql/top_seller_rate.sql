WITH marked AS (
    SELECT run_label, opportunity_ranking_within_clinic = 1 AS is_first,
           [disease_category, species] = first([disease_category, species]) OVER w AS is_top_seller
    FROM report_exports
    WINDOW w AS (PARTITION BY run_label, clinic_id
                 ORDER BY if(isnan(disease_category_share_pct), NULL, disease_category_share_pct) DESC NULLS LAST,
                          disease_category, species)
)
SELECT run_label, count(*) FILTER (is_first) AS rank_one_rows,
       count(*) FILTER (is_first AND is_top_seller) AS same_rows,
       100 * same_rows / nullif(rank_one_rows, 0) AS top_seller_pct
FROM marked
GROUP BY run_label
