SELECT ship_to_account_number, sales_segment, num_disease_categories,
       CASE WHEN if(s.ship_to_customer_tier = 'C', sales_segment = 'Large', sales_segment <> 'Outliers')
            THEN quantile_cont(num_disease_categories::DOUBLE, 0.25) OVER alike END AS p25_dc,
       ['Reduce', 'Large'][1 + (num_disease_categories > p25_dc)::INT] || ' Assortment' AS assortment_segment,
       sales_segment || coalesce(' - ' || assortment_segment, '') AS working_label
FROM size_segments s JOIN clinic_run_rate USING (ship_to_account_number)
WINDOW alike AS (PARTITION BY s.ship_to_customer_tier = 'C', sales_segment)
