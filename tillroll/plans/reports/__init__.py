"""The four standard reports, the job that runs them and their serving tables."""
