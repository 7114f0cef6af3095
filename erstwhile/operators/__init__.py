"""Operators on versioned tables and DataFrames.

``ordering``, ``folding``, ``joins`` and ``temporal_joins`` provide skew-resistant primitives that
stay balanced when a hot key accounts for a large share of the rows. Other modules build on them.
"""
