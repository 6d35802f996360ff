"""Model fitting and resampling. Models are trained on order aggregates computed in Spark."""
