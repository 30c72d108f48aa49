"""Reusable DataFrame operators.

latest   latest delivery per key and upserts
panel    event windows, monthly cells and spines, pre/post change, rebasing
frames   conforming columns, row filters, widening
stats    z-scores, exact medians, correlations, histograms, line fits, weighted means
codes    crosswalk remapping, prefix roll-ups, rule labelling
pca      first principal component over entities
ols      one-regressor least squares, inference and residual diagnostics
absorb   least squares with absorbed entity and period effects, clustered errors
"""
