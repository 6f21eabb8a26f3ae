"""Jobs that keep persisted tables up to date between runs. All are safe to rerun after an interruption."""
