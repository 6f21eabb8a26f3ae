"""Models that refine the rule-based plan: peer matching, churn risk, forecasts and action effects."""
