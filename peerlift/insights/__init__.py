"""Lists and summaries for reps, managers and analysts, built from a run's output tables."""
