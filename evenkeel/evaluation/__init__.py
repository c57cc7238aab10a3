"""Model evaluation and explainability: cross-validation, permutation importance and feature attributions."""
