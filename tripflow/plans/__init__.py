"""End-to-end plans: the fact build, loads, reports and profiles."""
