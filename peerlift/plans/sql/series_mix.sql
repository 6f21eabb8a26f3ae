SELECT ship_to_account_number, disease_category, species,
       sales::DOUBLE / 12 AS clinic_avg_monthly_sales, volume::DOUBLE / 12 AS clinic_avg_monthly_volume,
       clinic_sales::DOUBLE / 12 AS clinic_total_avg_sales, clinic_volume::DOUBLE / 12 AS clinic_total_avg_volume,
       sales::DOUBLE / nullif(clinic_sales, 0)::DOUBLE AS clinic_dc_share,
       volume::DOUBLE / nullif(clinic_volume, 0)::DOUBLE AS clinic_dc_share_volume
FROM trailing_totals
