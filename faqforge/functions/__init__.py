"""Column-level building blocks shared by the jobs: text cleaning and JSON rules."""
