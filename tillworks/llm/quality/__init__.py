"""Document quality scoring with a sparse ensemble of interpretable rules."""
