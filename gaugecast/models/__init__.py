"""`pyspark.ml` estimators and models for everything that is learned from data.

Fit and transform are always separate steps, so validation rows cannot leak into the fitted state.
"""
