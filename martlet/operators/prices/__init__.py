"""Operators for price time series.

There are two sets of indicators, and their values differ. The warehouse models (``staging``,
``performance``) allow partial windows and use open-to-close returns. The monitoring modules
(``indicators``, ``anomalies``, ``analysis``) require full windows and use close-to-close
returns.
"""
