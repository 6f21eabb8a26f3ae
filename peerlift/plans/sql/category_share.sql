SELECT ship_to_account_number, disease_category, species, sales AS dc_last_12m_sales,
       clinic_sales AS clinic_last_12m_sales,
       if(clinic_sales > 0 AND sales NOTNULL, sales::DOUBLE / clinic_sales::DOUBLE, 0) AS dc_share_pct
FROM trailing_totals
