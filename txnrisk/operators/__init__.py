"""DataFrame operators: splits, history windows, encoders, rules, metrics and decisions."""
