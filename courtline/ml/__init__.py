"""Model fitting and scoring: feature assembly, seeded splits, scaling, regressors, metrics.

Statistics and weights are the only things brought to the driver; every pass
over rows (fitting statistics, gradient steps, scoring, metrics) runs on the
executors.
"""
