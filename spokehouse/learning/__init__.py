"""Models that train on valid trips before a cutoff year and predict on the remaining data.

Trips with identical features are pre-aggregated, so training takes one scan regardless of the number of
iterations. A fitted model consists of a column expression and a lookup table, so scoring runs in the JVM.
"""
