"""Column expressions shared by the jobs: times, zone ids, keys and payloads."""
