SELECT ship_to_account_number, ship_to_account_name, ship_to_sales_territory_description, tier_group, cluster,
       fsum(final_monthly_opportunity) AS clinic_total_opportunity,
       fsum(final_monthly_opportunity_volume) AS clinic_total_opportunity_volume
FROM scored_month LEFT JOIN directory_entries USING (ship_to_account_number)
WHERE ship_to_sales_territory_description NOTNULL
GROUP BY ALL
