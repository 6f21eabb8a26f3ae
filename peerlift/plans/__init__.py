"""Pipelines that compose operators into a run's nine output tables, and the jobs that write and publish them."""
