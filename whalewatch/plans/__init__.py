"""End-to-end jobs: training, scoring, rolling monthly backtests and the
training report."""
