-- Each series in the last forecast month.
SELECT * FROM final_opportunity QUALIFY forecast_month = max(forecast_month) OVER ()
