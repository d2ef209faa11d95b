"""Transaction-risk analytics on Spark.

Scores card payments for fraud with DataFrame jobs: leakage-safe time splits,
per-card history features, train-only encoders, entity profiles, declarative
rules, MLlib models and calibration, approve / review / block threshold search
under business caps, exact ranking metrics and drift monitoring.
"""

__all__ = ["session"]
