"""Statistical models and optimisation. All models are descriptive or predictive, not causal."""
