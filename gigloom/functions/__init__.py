"""Column expressions shared by the jobs: text, numbers, dates, request bodies and ordering."""
