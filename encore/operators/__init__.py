"""DataFrame operators: identity resolution, counting, models and evaluation."""
