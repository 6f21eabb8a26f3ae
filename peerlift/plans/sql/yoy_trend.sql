WITH trends AS (
    SELECT ship_to_account_number, disease_category, species,
           coalesce(avg(sales) FILTER (age BETWEEN 13 AND 24), 0) AS ly_monthly_sales,
           coalesce(avg(volume) FILTER (age BETWEEN 13 AND 24), 0) AS ly_monthly_volume,
           if(ly_monthly_sales > 0, sum(sales) FILTER (age <= 11)::DOUBLE / 12 / ly_monthly_sales - 1, 0) AS dollars,
           if(ly_monthly_volume > 0, sum(volume) FILTER (age <= 11)::DOUBLE / 12 / ly_monthly_volume - 1, 0) AS pounds
    FROM series_months
    GROUP BY 1, 2, 3
    HAVING min(age) <= 11
)
SELECT * EXCLUDE (dollars, pounds),
       if(abs(dollars) < 1e-9, 0, dollars) AS trend_pct, if(abs(pounds) < 1e-9, 0, pounds) AS trend_pct_volume
FROM trends
