"""The arrivals workload: staging, star schema, reports, checks and models."""
