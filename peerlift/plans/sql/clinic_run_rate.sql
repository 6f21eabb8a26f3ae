SELECT * EXCLUDE (run_month) FROM rates_by_run_month WHERE run_month = DATE '2026-09-01'
