"""riskpanel: credit-risk panel analytics on PySpark.

Turns monthly card statements into per-customer features, scores them with
MLlib models, evaluates them with a rank-based risk metric, blends prediction
files and derives consensus pseudo-labels -- all as DataFrame operations that
Catalyst plans and executors run in parallel.
"""

__all__ = ["spec"]
