"""txnrisk: transaction fraud analytics on Spark DataFrames.

The package labels card transactions with fraud scenarios, derives per-account
history features, evaluates and tunes models, scores requests in batch or as a
stream, and explains each score with tree SHAP contributions.  Every job is a
function from DataFrames to a DataFrame so that Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
