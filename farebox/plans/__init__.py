"""Composed jobs: the analytical build, report suites, and one entry point per query."""
