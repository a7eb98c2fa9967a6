"""Error-log analytics: normalised records, patterns, rates, impact and machine learning models."""
